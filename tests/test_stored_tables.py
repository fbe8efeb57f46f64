"""Jobs that run again on a stored table: rows are kept, replaced or appended."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from silverline.plans import crm, hr, staff
from tests.rows import user, users_df

LATER = datetime(2025, 2, 1)


def land(df, folder, name):
    """Save a raw table as a new version of the landed file set."""
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_contacts_replace_stored_rows_and_read_only_newer_ones(spark, tmp_path):
    def contacts(*rows):
        raw = [(f"r{i}", at, json.dumps({"Id": key, "Email": email})) for i, (key, at, email) in enumerate(rows)]
        return spark.createDataFrame(raw, "_airbyte_raw_id string, _airbyte_extracted_at timestamp, _airbyte_data string")

    target = str(tmp_path / "silver")
    land(contacts(("A", datetime(2024, 1, 1), "a@x.com"), ("B", datetime(2024, 1, 2), "b@x.com")), tmp_path, "crm_contacts_raw")
    crm.silver_contacts_job(spark, str(tmp_path), target=target)
    land(contacts(("A", datetime(2024, 1, 3), "new@x.com"), ("B", datetime(2024, 1, 1), "older@x.com"),
                  ("C", datetime(2024, 1, 3), "c@x.com")), tmp_path, "crm_contacts_raw")
    out = crm.silver_contacts_job(spark, str(tmp_path), LATER, target)
    assert {r["contact_id"]: (r["email"], r["_dbt_loaded_at"].year, r["_dbt_loaded_at"].month) for r in out.collect()} == {
        "A": ("new@x.com", 2025, 2), "B": ("b@x.com", 2025, 1), "C": ("c@x.com", 2025, 2)}


def test_hr_rows_merge_into_the_stored_table(spark, tmp_path):
    def export(*rows):
        return spark.createDataFrame([(key, None, None, title, None, None, at) for key, title, at in rows],
                                     "erp_employee_id string, email string, hire_date string, job_title string, "
                                     "department string, phone string, _extracted_at timestamp")

    target = str(tmp_path / "silver")
    land(export(("E1", "Junior", datetime(2024, 1, 1)), ("E2", "Clerk", datetime(2024, 1, 1))), tmp_path, "hr_staff")
    hr.silver_hr_staff_job(spark, str(tmp_path), target)
    land(export(("E1", "Senior", datetime(2024, 2, 1)), ("E3", "Cook", datetime(2024, 2, 1))), tmp_path, "hr_staff")
    out = hr.silver_hr_staff_job(spark, str(tmp_path), target)
    assert {r["erp_employee_id"]: r["job_title"] for r in out.collect()} == {"E1": "Senior", "E2": "Clerk", "E3": "Cook"}


def test_cross_references_only_gain_unseen_keys(spark, tmp_path):
    first, second = [], []
    user(first, datetime(2024, 1, 1), "r1", "a")
    user(second, datetime(2024, 2, 1), "r2", "a")
    user(second, datetime(2024, 2, 1), "r3", "b")
    owners = spark.createDataFrame([(1, "A@example.com"), (2, "b@example.com")], "hubspot_owner_id long, email string")
    land(owners, tmp_path, "crm_owners")
    land(users_df(spark, first), tmp_path, "dir_users_raw")
    directory, crm_target = str(tmp_path / "directory"), str(tmp_path / "crm")
    staff.staff_source_xref_job(spark, str(tmp_path), target=directory)
    assert crm.crm_owner_xref_job(spark, str(tmp_path), crm_target).count() == 1
    land(users_df(spark, second), tmp_path, "dir_users_raw")
    xref = staff.staff_source_xref_job(spark, str(tmp_path), LATER, directory)
    assert {r["source_user_id"]: r["_loaded_at"].month for r in xref.collect()} == {"a": 1, "b": 2}
    assert [r["source_user_id"] for r in crm.crm_owner_xref_job(spark, str(tmp_path), crm_target).orderBy("source_user_id").collect()] == ["1", "2"]


def test_a_small_staff_batch_does_not_shuffle_the_stored_table(spark, tmp_path):
    rows = []
    user(rows, datetime(2024, 5, 1), "r1", "7", manager='{"id": "9"}')
    ids = spark.range(300_000).select(F.col("id").cast("string").alias("ms_graph_id"))
    made = staff.staff_golden_record(staff.bronze_users(users_df(spark, rows)), datetime(2024, 6, 1))
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in made.schema if f.name not in ("ms_graph_id", "staff_id", "_source_updated_at")]
    ids.select("*", F.sha2("ms_graph_id", 256).alias("staff_id"), F.lit("2024-01-01").cast("timestamp").alias("_source_updated_at"),
               *others).write.parquet(str(tmp_path / "stored"))
    stored = spark.read.parquet(str(tmp_path / "stored"))
    merged = staff.staff_golden_record(staff.bronze_users(users_df(spark, rows)), LATER, existing=stored, stage=staff.written_batch)
    merged.write.format("noop").mode("overwrite").save()
    final = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Exchange hashpartitioning" not in final and "BroadcastHashJoin" in final
    row = merged.where("ms_graph_id = '7'").first()
    assert merged.count() == 300_000 and row["manager_staff_id"] == stored.where("ms_graph_id = '9'").first()["staff_id"]
