"""What changed, when, and who holds open work: histories rebuilt from landed versions, and handover lists."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.config import AS_OF, SYSTEM_DIRECTORY
from silverline.functions import STATUS_LABELS, decode, long_from_text, ntz_from_iso, round_tenths
from silverline.functions.casting import long_text_ok
from silverline.functions.numbers import hours_between
from silverline.functions.text import normalize_email
from silverline.functions.times import ntz_timestamp, utc_timestamp
from silverline.operators.dedupe import latest_per_key
from silverline.plans import crm, people, staff, tickets
from silverline.plans.common import materialize
from silverline.session import use_utc
from silverline.sources.raw import read_raw

CHANGE_FIELDS = ["email", "first_name", "last_name", "display_name", "job_title", "department", "phone", "is_active",
                 "erp_employee_id", "manager_ms_graph_id"]
LOST_OR_WON = ("closedwon", "closedlost")
REPLAY_MONTHS = [datetime(2024, month, 1) for month in range(2, 13)] + [datetime(2025, 1, 1)]


def ticket_status_history(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """One row per spell that a ticket spent in one status, in order of its updates.

    Versions without a readable ID, update time or status are ignored; a
    NULL status is a status of its own.  Of versions with one update time,
    the latest emitted counts, so re-emitted versions change nothing.
    """
    status = F.col("status")
    versions = bronze.where(status.isNull() | long_text_ok(status)).select(
        long_from_text(F.col("ticket_id")).alias("ticket_id"), ntz_from_iso(F.col("updated_at")).alias("started_at"),
        long_from_text(status).alias("status_code"), "_airbyte_emitted_at", "_airbyte_ab_id",
    ).where("ticket_id is not null and started_at is not null")
    versions = latest_per_key(versions, ["ticket_id", "started_at"], [
        F.col("_airbyte_emitted_at").desc_nulls_last(), F.col("_airbyte_ab_id").desc_nulls_last()])
    in_order = Window.partitionBy("ticket_id").orderBy("started_at")
    before = F.lag(F.struct("status_code")).over(in_order)
    spells = versions.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col("_before.status_code").eqNullSafe(F.col("status_code")))
    ended = F.lead("started_at").over(in_order)
    return spells.select(
        "ticket_id", F.row_number().over(in_order).alias("spell_no"), "status_code",
        decode(F.col("status_code"), STATUS_LABELS).alias("status_label"), "started_at", ended.alias("ended_at"),
    ).withColumn("hours_in_status", round_tenths(
        hours_between(F.coalesce("ended_at", ntz_timestamp(as_of)), F.col("started_at"))))


def staff_states(bronze: DataFrame) -> DataFrame:
    """The cleaned fields of every person at each directory sync that saw them."""
    users = staff.internal_only(bronze.withColumn("ms_graph_id", F.trim("user_id")))
    states = latest_per_key(users, ["ms_graph_id", "_airbyte_extracted_at"], [F.col("_airbyte_raw_id").desc_nulls_last()])
    return staff.clean_staff_fields(states.withColumn("email", normalize_email("mail", "user_principal_name")))


def staff_changes(bronze: DataFrame) -> DataFrame:
    """One row per person, directory sync and field whose cleaned value differs from the sync before.

    Guests, external principals and rows without an ID or principal name
    are ignored.  A person's first state is no change.
    """
    fields = staff_states(bronze).withColumnRenamed("_manager_graph_id", "manager_ms_graph_id")
    values = F.struct(*[F.col(c).cast("string").alias(c) for c in CHANGE_FIELDS])
    states = fields.select("ms_graph_id", F.col("_source_updated_at").alias("changed_at"), values.alias("new"))
    before = F.lag(F.struct("changed_at", "new")).over(Window.partitionBy("ms_graph_id").orderBy("changed_at"))
    pairs = states.withColumn("old", before).where("old is not null")
    changes = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"old.new.{c}").alias("old_value"),
                                 F.col(f"new.{c}").alias("new_value")) for c in CHANGE_FIELDS])
    return pairs.select("ms_graph_id", "changed_at", F.col("old.changed_at").alias("previous_seen_at"), F.inline(
        F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"])))).select(
        "ms_graph_id", "changed_at", "field", "previous_seen_at", "old_value", "new_value")


def staff_open_work(dim: DataFrame, summary: DataFrame, desk_xref: DataFrame, deals: DataFrame) -> DataFrame:
    """Open tickets and deals of each staff member who holds any.

    Tickets are counted per desk ID and deals per owner before they meet
    the people, so a busy member costs no more than others.
    """
    per_agent = summary.where("is_open and responder_id is not null").groupBy(
        F.col("responder_id").cast("string").alias("source_user_id")).agg(
        F.count("*").alias("open_tickets"), F.count_if("is_resolution_sla_breached").alias("overdue_tickets"))
    held_tickets = per_agent.join(desk_xref.select("source_user_id", "staff_id"), "source_user_id").drop("source_user_id")
    is_open = F.col("stage").isNull() | ~F.col("stage").isin(*LOST_OR_WON)
    held_deals = deals.where(is_open & F.col("owner_staff_id").isNotNull()).groupBy(F.col("owner_staff_id").alias("staff_id")).agg(
        F.count("*").alias("open_deals"), F.sum("amount").alias("open_deal_amount"))
    measures = {"open_tickets": "bigint", "overdue_tickets": "bigint", "open_deals": "bigint", "open_deal_amount": "decimal(28,2)"}
    work = held_tickets.unionByName(held_deals, allowMissingColumns=True).groupBy("staff_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in measures.items()])
    return dim.select("staff_id", "ms_graph_id", "display_name", "is_active", "manager_email").join(
        work, "staff_id").drop("staff_id")


def staff_data_tests(bronze: DataFrame, staff_table: DataFrame, xref: DataFrame) -> DataFrame:
    """Failing rows and verdict of every test declared for the three staff tables.

    NULL values fail only the not-null tests.  ``run_ok`` is false on
    every row as soon as one test has the verdict ``error``.
    """
    def result(table: str, column: str, test: str, failures, severity: str = "error"):
        return F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
                        F.lit(severity).alias("severity"), failures.cast("bigint").alias("failures"))

    required = (("bronze", bronze, ["user_id", "user_principal_name"]),
                ("staff", staff_table, ["staff_id", "ms_graph_id", "email", "display_name", "is_active", "_source_updated_at",
                                        "_loaded_at", "_updated_at"]),
                ("xref", xref, ["surrogate_key", "staff_id", "source_system", "source_user_id"]))
    reports = []
    for name, table, columns in required:
        tests = [result(name, c, "not_null", F.count_if(F.col(c).isNull())) for c in columns]
        if name == "xref":
            tests.append(result(name, "source_system", "accepted_values", F.count_if(F.col("source_system") != SYSTEM_DIRECTORY), "warn"))
        reports.append(table.agg(F.array(*tests).alias("tests")))
    for name, table, column in (("staff", staff_table, "staff_id"), ("staff", staff_table, "ms_graph_id"),
                                ("staff", staff_table, "email"), ("xref", xref, "surrogate_key")):
        counts = table.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n")).where("n > 1")
        reports.append(counts.agg(F.array(result(name, column, "unique", F.coalesce(F.sum("n"), F.lit(0)))).alias("tests")))
    orphans = xref.where("staff_id is not null").join(staff_table.select("staff_id"), "staff_id", "left_anti")
    reports.append(orphans.agg(F.array(result("xref", "staff_id", "relationships", F.count("*"))).alias("tests")))
    report = people.union_sources(*reports).select(F.inline("tests")).withColumn(
        "verdict", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")))
    # A report holds one row per declared test, so one task can see them all.
    return report.withColumn("run_ok", F.min(F.col("verdict") != "error").over(Window.partitionBy(F.lit(1))))


# ---------------------------------------------------------------- jobs

def ticket_status_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each ticket entered and left each status, and for how long."""
    return ticket_status_history(tickets.load_bronze(spark, data_dir), AS_OF)


def staff_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of staff fields that changed between directory syncs."""
    use_utc(spark)
    return staff_changes(staff.bronze_users(read_raw(spark, data_dir, "dir_users_raw")))


def staff_open_work_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handover list: open tickets and deals per staff member, with active flag and manager."""
    members = materialize(spark, staff.staff_full_load(spark, data_dir), "silver_staff")
    summary = tickets.ticket_summary(tickets.silver_full_load(spark, data_dir), AS_OF)
    return staff_open_work(staff.dim_staff(members), summary, people.desk_people_xref_full(spark, data_dir, members),
                           crm.silver_deals_full(spark, data_dir, members))


def staff_data_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the staff tables; the staff dimension is published only if no test ends in an error."""
    use_utc(spark)
    members = staff.staff_incremental(spark, data_dir)
    xref = materialize(spark, staff.staff_xref(members, AS_OF), "silver_staff_source_xref")
    report = materialize(spark, staff_data_tests(staff.bronze_directory_users_job(spark, data_dir), members, xref), "staff_data_tests")
    if report.where("not run_ok").isEmpty():
        materialize(spark, staff.dim_staff(members), "gold_dim_staff")
    return report


def staff_load_replay_job(spark: SparkSession, data_dir: str, months: list[datetime] = REPLAY_MONTHS) -> DataFrame:
    """Rebuild the stored staff table by its monthly loads, each from the table before, and log every run."""
    use_utc(spark)
    bronze = staff.bronze_users(read_raw(spark, data_dir, "dir_users_raw"))
    stored, mark, log = None, None, []
    for run_at in months:
        batch = bronze.where(F.col("_airbyte_extracted_at") < utc_timestamp(run_at))
        if mark is not None:
            batch = batch.where(F.col("_airbyte_extracted_at") > F.lit(mark).cast("timestamp"))
        stored = materialize(spark, staff.staff_golden_record(
            batch, run_at, existing=stored, stage=staff.written_batch, use_watermark=False), "silver_staff")
        now = utc_timestamp(run_at)
        # Every row of the batch carries this run's time; only new rows were also first loaded by it.
        after = stored.agg(
            F.count("*").alias("rows"), F.count_if(F.col("_loaded_at") == now).alias("inserted"),
            F.count_if(F.col("_updated_at") == now).alias("touched"), F.max("_source_updated_at").cast("string").alias("mark")).first()
        log.append((str(run_at), mark, batch.count(), after["inserted"], after["touched"] - after["inserted"], after["rows"]))
        mark = after["mark"]
    runs = spark.createDataFrame(log, "run_at string, mark string, read_rows long, inserted long, updated long, stored_rows long")
    return runs.withColumns({"run_at": F.col("run_at").cast("timestamp"), "mark": F.col("mark").cast("timestamp")})
