"""The organization behind the staff record: reporting lines, and people who are stored twice."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.config import AS_OF
from silverline.operators.dedupe import latest_per_key
from silverline.operators.hierarchy import reporting_lines
from silverline.operators.joins import lookup
from silverline.operators.quality import unique
from silverline.plans import staff
from silverline.plans.common import materialize, publish


def org_chart(members: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Level, top manager and numbers of reports per person; see :func:`reporting_lines` for loops."""
    people = store(lookup(members, F.col("manager_staff_id"), members, "staff_id", {"ms_graph_id": "manager_ms_graph_id"},
                          spread_by=F.col("ms_graph_id")).select("ms_graph_id", "manager_ms_graph_id"))
    lines = reporting_lines(people.select(F.col("ms_graph_id").alias("id"), F.col("manager_ms_graph_id").alias("parent")), store)
    direct = people.where("manager_ms_graph_id != ms_graph_id").groupBy(F.col("manager_ms_graph_id").alias("id")).agg(
        F.count("*").alias("direct"))
    return people.withColumnRenamed("ms_graph_id", "id").join(lines, "id").join(direct, "id", "left").select(
        F.col("id").alias("ms_graph_id"), "manager_ms_graph_id", "level", F.col("top").alias("top_ms_graph_id"),
        F.coalesce("direct", F.lit(0)).cast("long").alias("direct_reports"), F.col("below").alias("all_reports"), "in_loop")


def retired_staff(members: DataFrame) -> DataFrame:
    """Staff records that another record with the same email replaces, and which one does.

    The record updated last stays.  Records without an email stay, too.
    """
    with_email = members.where("email is not null").select("email", "staff_id", "ms_graph_id", "_source_updated_at")
    kept = latest_per_key(with_email, ["email"], [F.col("_source_updated_at").desc_nulls_last(), F.col("ms_graph_id").desc_nulls_last()])
    kept = kept.select("email", F.col("staff_id").alias("kept_staff_id"), F.col("ms_graph_id").alias("kept_ms_graph_id"))
    return with_email.join(kept, "email").where("staff_id != kept_staff_id").select(
        "staff_id", "ms_graph_id", "kept_staff_id", "kept_ms_graph_id")


def redirect(rows: DataFrame, column: str, retired: DataFrame, row_id: str) -> DataFrame:
    """``rows`` whose staff IDs in ``column`` name the staying records."""
    found = lookup(rows, F.col(column), retired, "staff_id", {"kept_staff_id": "_kept"}, spread_by=F.col(row_id))
    return found.withColumn(column, F.coalesce("_kept", column)).drop("_kept")


def without_retired(members: DataFrame, retired: DataFrame) -> DataFrame:
    """The staying records, with managers that stay."""
    staying = members.join(retired.select("staff_id"), "staff_id", "left_anti")
    return redirect(staying, "manager_staff_id", retired, "ms_graph_id").select(*members.columns)


def merged_people(merged: DataFrame, retired: DataFrame) -> DataFrame:
    """Each staying record with its manager and the directory IDs merged into it."""
    gone = retired.groupBy(F.col("kept_ms_graph_id").alias("ms_graph_id")).agg(F.sort_array(F.collect_list("ms_graph_id")).alias("gone"))
    rows = lookup(merged, F.col("manager_staff_id"), merged, "staff_id", {"ms_graph_id": "manager_ms_graph_id"}, spread_by=F.col("ms_graph_id"))
    return rows.join(gone, "ms_graph_id", "left").select(
        "ms_graph_id", "email", "display_name", "job_title", "department", "is_active", "manager_ms_graph_id",
        F.coalesce("gone", F.array().cast("array<string>")).alias("retired_ms_graph_ids"))


# ---------------------------------------------------------------- jobs

def org_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting lines of all staff: level, top manager, direct and total reports, and loops."""
    return org_chart(staff.staff_full_load(spark, data_dir), lambda rows: materialize(spark, rows, "org_chart"))


def merge_duplicate_staff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one stored staff record per email, and point managers and cross-references to it.

    Writes the merged staff table, the map from retired to staying records
    and the redirected cross-reference.
    """
    members = staff.staff_incremental(spark, data_dir)
    retired = materialize(spark, retired_staff(members), "retired_staff")

    def repeated_emails(table: DataFrame) -> DataFrame:
        return unique(table, "email")

    def managers_retired(table: DataFrame) -> DataFrame:
        return table.join(retired.select(F.col("staff_id").alias("manager_staff_id")), "manager_staff_id", "left_semi")

    def entries_retired(table: DataFrame) -> DataFrame:
        return table.join(retired.select("staff_id"), "staff_id", "left_semi")

    merged = publish(spark, without_retired(members, retired), "silver_staff", [repeated_emails, managers_retired])
    publish(spark, redirect(staff.staff_xref(members, AS_OF), "staff_id", retired, "surrogate_key"), "silver_staff_source_xref", [entries_retired])
    return merged_people(merged, retired)
