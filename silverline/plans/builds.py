"""Scheduled daily builds: each layer written once, then its data tests.

The staff build runs bronze view -> staff record -> cross-reference ->
tests -> staff dimension; the service-desk build runs bronze -> silver
(+ rejects) -> tests -> summary, daily metrics and SLA marts ->
reconciliation and checks.  Every table is written to the run folder and
later steps read the written table, so each layer is computed once and
lineage stays short.  Both return one row per data test.  A silver table
with a failed test (``run_ok`` is false) stops the build before gold;
warnings do not.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.config import AS_OF, SYSTEM_DIRECTORY
from silverline.operators.joins import combine_rows
from silverline.operators.quality import with_run_ok
from silverline.plans.common import CheckFailed
from silverline.session import run_folder, use_utc
from silverline.sources.raw import read_raw
from silverline.sources.store import save_table, save_view


def _write(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    path = f"{root}/{name}"
    save_table(df, path)
    return spark.read.parquet(path)


def _results(results: list[tuple[str, str, Column]], sources: DataFrame) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.lit(sev).alias("severity"), c.cast("bigint").alias("failures"))
        for n, sev, c in results])
    return sources.select(F.inline(rows))


def _graded(spark: SparkSession, results: DataFrame, root: str, name: str) -> tuple[DataFrame, bool]:
    """The written test report of a layer, and whether no test ended in an error."""
    graded = results.withColumn("verdict", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))
    report = _write(spark, with_run_ok(graded).select("check_name", "severity", "failures", "verdict", "run_ok"), root, name)
    return report, report.where("not run_ok").isEmpty()


def staff_build(spark: SparkSession, data_dir: str, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Build the staff layers under ``root`` and return the data-test report."""
    from silverline.plans.staff import bronze_users, dim_staff, staff_golden_record, staff_xref, written_batch

    use_utc(spark)
    bronze = save_view(bronze_users(read_raw(spark, data_dir, "dir_users_raw")), "bronze_entraid_users")
    staff = _write(spark, staff_golden_record(bronze, as_of, stage=written_batch), root, "silver_staff")
    xref = _write(spark, staff_xref(staff, as_of), root, "silver_staff_source_xref")
    required = ("staff_id", "ms_graph_id", "email", "is_active", "display_name", "_source_updated_at", "_updated_at")
    source_keys = ("user_id", "user_principal_name")
    b = bronze.agg(*[F.count_if(F.col(c).isNull()).alias(f"b_{c}") for c in source_keys])
    s = staff.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in required],
        *[(F.count(c) - F.count_distinct(c)).alias(f"uq_{c}") for c in ("staff_id", "ms_graph_id", "email")],
    )
    orphans = staff.where(F.col("manager_staff_id").isNotNull()).join(
        staff.select(F.col("staff_id").alias("manager_staff_id")), "manager_staff_id", "left_anti").agg(
        F.count("*").alias("orphans"))
    strangers = xref.where(F.col("staff_id").isNotNull()).join(staff.select("staff_id"), "staff_id", "left_anti").agg(
        F.count("*").alias("strangers"))
    x = xref.agg(F.count_if(F.col("surrogate_key").isNull()).alias("x_nn"),
                 F.count_if(F.col("source_system") != SYSTEM_DIRECTORY).alias("x_system"),
                 (F.count("surrogate_key") - F.count_distinct("surrogate_key")).alias("x_uq"))
    # Bronze rows without a key never reach the staff record, so they are worth a warning only.
    checks = [(f"not_null_bronze_{c}", "warn", F.col(f"b_{c}")) for c in source_keys]
    checks += [(f"not_null_staff_{c}", "error", F.col(f"nn_{c}")) for c in required]
    checks += [(f"unique_staff_{c}", "error", F.col(f"uq_{c}")) for c in ("staff_id", "ms_graph_id", "email")]
    checks += [("relationships_staff_manager", "error", F.col("orphans")),
               ("relationships_xref_staff", "error", F.col("strangers")),
               ("accepted_values_xref_source_system", "warn", F.col("x_system")),
               ("not_null_xref_surrogate_key", "error", F.col("x_nn")),
               ("unique_xref_surrogate_key", "error", F.col("x_uq"))]
    report, passed = _graded(spark, _results(checks, combine_rows(b, s, orphans, strangers, x)), root, "staff_tests")
    if passed:
        _write(spark, dim_staff(staff), root, "gold_dim_staff")
    return report


def service_desk_build(spark: SparkSession, data_dir: str, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Build the service-desk layers under ``root`` and return the data-test report."""
    from silverline.plans.checks import gold_expression_checks, run_checks
    from silverline.plans.tickets import (
        bronze_tickets, current_versions, daily_metrics, quarantine_from_current, silver_from_current,
        sla_performance, ticket_summary,
    )

    use_utc(spark)
    bronze = save_view(bronze_tickets(read_raw(spark, data_dir, "desk_tickets_raw")), "bronze_freshservice_tickets")
    current = _write(spark, current_versions(bronze), root, "ticket_current_versions")
    _write(spark, quarantine_from_current(current), root, "silver_ticket_quarantine")
    silver = _write(spark, silver_from_current(current, as_of), root, "silver_freshservice_tickets")
    silver_checks = run_checks(silver, as_of).select("check_name", "severity", "failures")
    report, passed = _graded(spark, silver_checks, root, "silver_tests")
    if not passed:
        return report
    summary = _write(spark, ticket_summary(silver, as_of), root, "gold_ticket_summary")
    daily = _write(spark, daily_metrics(silver, as_of), root, "gold_daily_ticket_metrics")
    sla = _write(spark, sla_performance(silver, as_of), root, "gold_sla_performance")
    gold = gold_expression_checks(summary, daily, sla).select(
        "check_name", F.lit("error").alias("severity"), "failures")
    counts = combine_rows(
        current.agg(F.count("*").alias("keys"), F.count_if(F.size("_bad") > 0).alias("q")),
        silver.agg(F.count("*").alias("s")),
        summary.agg(F.count("*").alias("m")),
        daily.agg(F.coalesce(F.sum("tickets_created"), F.lit(0)).alias("d")),
    )
    recon = counts.select(
        F.lit("layer_reconciliation").alias("check_name"), F.lit("error").alias("severity"),
        (F.abs(F.col("s") + F.col("q") - F.col("keys")) + F.abs(F.col("m") - F.col("s"))
         + F.abs(F.col("d") - F.col("s"))).cast("bigint").alias("failures"))
    silver_results = report.select("check_name", "severity", "failures")
    return _graded(spark, silver_results.unionByName(gold).unionByName(recon), root, "service_desk_tests")[0]


def stop_on_error(report: DataFrame) -> DataFrame:
    """Raise :class:`CheckFailed` when any check has an error verdict."""
    bad = report.where(F.col("verdict") == "error").limit(1).collect()
    if bad:
        raise CheckFailed(f"data test failed: {bad[0]['check_name']}")
    return report


def staff_daily_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily build of the staff layers (bronze view, staff, cross-reference, dimension) and tests."""
    return staff_build(spark, data_dir, run_folder(spark, "staff_daily_build"))


def service_desk_daily_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily build of the service-desk layers followed by reconciliation and checks."""
    return service_desk_build(spark, data_dir, run_folder(spark, "service_desk_daily_build"))
