"""Catalog reports round-trip through their CSV files; daily builds write what the jobs compute."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from silverline.plans import builds, staff, tickets
from silverline.plans.catalog import landed_tables
from silverline.sources.catalog import column_catalog, export_sample, write_report_csv


def test_column_catalog_round_trips_through_csv(spark, sf01):
    report = column_catalog(landed_tables(spark, sf01))
    out = os.path.join(tempfile.mkdtemp(prefix="catalog-"), "report")
    write_report_csv(report, out)
    csv_files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(csv_files) == 1
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == report.columns and back.count() == report.count()
    users = {r["column_name"]: r for r in report.where(F.col("table_name") == "dir_users_raw").collect()}
    raw = spark.read.parquet(os.path.join(sf01, "dir_users_raw.parquet"))
    assert users["mail"]["null_count"] == raw.where(F.col("mail").isNull()).count()
    assert users["mail"]["observed_max_length"] == raw.agg(F.max(F.char_length("mail"))).first()[0]
    assert users["identities"]["data_type"].startswith("array<struct<") and users["id"]["ordinal_position"] == 4


def test_export_sample_writes_first_rows_per_table(spark, sf01, tmp_path):
    tables = landed_tables(spark, sf01)
    tables["empty_table"] = tables["crm_owners"].limit(0)
    sample = export_sample(tables, str(tmp_path))
    assert not (tmp_path / "empty_table").exists()
    owners = sorted(sample.where(F.col("table_name") == "crm_owners").collect(), key=lambda r: r["row_no"])
    expected = spark.read.parquet(os.path.join(sf01, "crm_owners.parquet")).orderBy("hubspot_owner_id").limit(10)
    assert [r["first_value"] for r in owners] == [str(r["hubspot_owner_id"]) for r in expected.collect()]
    assert json.loads(owners[0]["row_json"])["hubspot_owner_id"] == expected.first()["hubspot_owner_id"]
    users_csv = spark.read.option("header", "true").csv(str(tmp_path / "dir_users_raw"))
    assert users_csv.count() == 10 and users_csv.first()["identities"].startswith("[")


def test_staff_build_writes_the_layers_and_passes(spark, sf01, tmp_path):
    report = builds.staff_build(spark, sf01, str(tmp_path))
    # the raw users hold rows without an ID, which is worth a warning
    assert all((r["verdict"] == "pass" or r["check_name"].startswith("not_null_bronze")) and r["run_ok"] for r in report.collect())
    written = spark.read.parquet(str(tmp_path / "gold_dim_staff"))
    direct = staff.dim_staff_job(spark, sf01)
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0


def test_service_desk_build_reconciles(spark, sf01, tmp_path):
    report = {r["check_name"]: r for r in builds.service_desk_build(spark, sf01, str(tmp_path)).collect()}
    assert report["layer_reconciliation"]["failures"] == 0
    assert all(r["verdict"] != "error" for r in report.values())
    daily = spark.read.parquet(str(tmp_path / "gold_daily_ticket_metrics"))
    direct = tickets.daily_ticket_metrics_job(spark, sf01)
    assert daily.exceptAll(direct).count() == 0 and direct.exceptAll(daily).count() == 0


def test_inventory_over_catalog_views(spark):
    from silverline.sources.catalog import catalog_tables, table_inventory

    spark.range(3).createOrReplaceTempView("inv_alpha_one")
    spark.range(5).createOrReplaceTempView("inv_alpha_two")
    spark.range(1).createOrReplaceTempView("inv_beta")
    tables = catalog_tables(spark, "inv_")
    got = {r["table_name"]: (r["prefix"], r["rows"], r["tables_with_prefix"]) for r in table_inventory(tables).collect()}
    assert got == {"inv_alpha_one": ("inv", 3, 3), "inv_alpha_two": ("inv", 5, 3), "inv_beta": ("inv", 1, 3)}


def test_a_failed_silver_test_leaves_no_gold(spark, tmp_path):
    # a made-up ticket last emitted a year before the build, so the freshness test fails
    payload = json.dumps({"id": 1, "status": 2, "created_at": "2024-01-01T00:00:00Z", "updated_at": "2024-01-01T00:00:00Z"})
    raw = spark.createDataFrame([("r1", payload)], "_airbyte_ab_id string, _airbyte_data string")
    raw.withColumn("_airbyte_emitted_at", F.lit("2024-01-02").cast("timestamp_ntz")).write.parquet(str(tmp_path / "desk_tickets_raw.parquet"))
    report = builds.service_desk_build(spark, str(tmp_path), str(tmp_path / "out"))
    assert report.count() > 0 and report.where("run_ok").isEmpty()
    assert (tmp_path / "out" / "silver_freshservice_tickets").exists()
    assert not list((tmp_path / "out").glob("gold_*"))
