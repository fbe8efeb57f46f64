"""Composite data tests, reconciliation and profiling of the ticket and staff layers.

Row-level rules over one table are fused into a single aggregate
(``count_if`` per rule) so a suite of checks costs one scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.config import AS_OF
from silverline.functions.codes import KNOWN_STATUS_LABELS, OPEN_LABELS
from silverline.operators.profile import distribution, duplicate_keys, json_keys, profile_nulls, value_counts
from silverline.operators.quality import (
    calendar_gaps,
    contract_report,
    freshness,
    freshness_age,
    freshness_status,
    graded,
    unique_combination,
    with_run_ok,
)
from silverline.operators.joins import combine_rows
from silverline.plans.common import materialize

# Declared staff contract: (column, type, max length, required).
STAFF_CONTRACT = [
    ("staff_id", "string", 36, True),
    ("ms_graph_id", "string", 255, True),
    ("erp_employee_id", "string", 100, False),
    ("email", "string", 320, True),
    ("first_name", "string", 150, False),
    ("last_name", "string", 150, False),
    ("display_name", "string", 300, False),
    ("job_title", "string", 255, False),
    ("department", "string", 255, False),
    ("phone", "string", 50, False),
    ("is_active", "boolean", None, True),
]

STAFF_REQUIRED = ["staff_id", "ms_graph_id", "email", "is_active", "_loaded_at"]
XREF_REQUIRED = ["surrogate_key", "staff_id", "source_system", "source_user_id"]

DAILY_COUNT_COLUMNS = [
    "tickets_created", "tickets_resolved", "tickets_closed", "open_ticket_backlog",
    "escalated_tickets_created", "high_urgent_tickets_created",
]


def _outside(c, lo: float, hi: float):
    return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))


def gold_expression_checks(summary: DataFrame, daily: DataFrame, sla: DataFrame) -> DataFrame:
    """Four rule checks over the marts; each row has failures and passed."""
    neg = None
    for c in DAILY_COUNT_COLUMNS:
        cond = F.col(c).isNotNull() & (F.col(c) < 0)
        neg = cond if neg is None else neg | cond
    d = daily.agg(F.count_if(neg).alias("a"), F.count_if(_outside("pct_resolved_same_day", 0, 100)).alias("b"))
    s = sla.agg(F.count_if(_outside("resolution_sla_pct", 0, 100) | _outside("first_response_sla_pct", 0, 100))
                .alias("c"))
    expected_open = F.col("status_label").isin(*OPEN_LABELS)
    m = summary.agg(F.count_if(F.col("is_open").isNotNull() & F.col("status_label").isNotNull()
                               & (F.col("is_open") != expected_open)).alias("d"))
    rows = F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(col).cast("bigint").alias("failures"))
        for name, col in (("daily_counts_non_negative", "a"), ("daily_pct_in_range", "b"),
                          ("sla_pct_in_range", "c"), ("summary_open_matches_status", "d"))
    ])
    out = combine_rows(d, s, m).select(F.inline(rows))
    return out.withColumn("passed", F.col("failures") == 0)


def staff_not_null(staff: DataFrame, xref: DataFrame) -> DataFrame:
    """Nine not-null tests, one row each: check_name ('table.column') and failures."""
    s = staff.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in STAFF_REQUIRED])
    x = xref.agg(*[F.count_if(F.col(c).isNull()).alias(f"x_{c}") for c in XREF_REQUIRED])
    rows = [F.struct(F.lit(f"staff.{c}").alias("check_name"), F.col(c).cast("bigint").alias("failures"))
            for c in STAFF_REQUIRED]
    rows += [F.struct(F.lit(f"xref.{c}").alias("check_name"), F.col(f"x_{c}").cast("bigint").alias("failures"))
             for c in XREF_REQUIRED]
    return combine_rows(s, x).select(F.inline(F.array(*rows)))


def unmapped_codes(silver: DataFrame) -> DataFrame:
    """(field, code, tickets) for status, priority and source codes that decode to Unknown."""
    stacked = silver.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}_code").alias("code"), F.col(f"{f}_label").alias("label"))
        for f in ("status", "priority", "source")])))
    return stacked.where(F.col("label") == "Unknown").groupBy("field", "code").agg(F.count("*").alias("tickets"))


def run_checks(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Five silver ticket tests graded pass / warn / error, with ``run_ok`` on every row.

    One scan and a two-level aggregate: rows are first counted per ticket
    ID (with each row rule and the newest emission folded in), then the
    per-ID counts are totalled, which also yields the rows of repeated IDs.
    """
    known = F.col("status_label").isin(*KNOWN_STATUS_LABELS)
    per_id = silver.groupBy("ticket_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("status_label").isNotNull() & ~known).alias("bad_label"),
        F.count_if(F.col("created_at").isNull()).alias("null_created"),
        F.max("_airbyte_emitted_at").alias("newest"),
    )
    key_null = F.col("ticket_id").isNull()
    totals = per_id.agg(
        F.coalesce(F.sum(F.when(key_null, F.col("n"))), F.lit(0)).alias("null_id"),
        F.coalesce(F.sum(F.when(~key_null & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("dup_rows"),
        F.coalesce(F.sum("bad_label"), F.lit(0)).alias("bad_label"),
        F.coalesce(F.sum("null_created"), F.lit(0)).alias("null_created"),
        F.max("newest").alias("newest"),
    )
    fresh = freshness_status(F.col("newest"), freshness_age(F.col("newest"), as_of))
    graded_rows = totals.withColumn("fresh", fresh)
    fresh_sev = F.when(F.col("fresh") == "error", F.lit("error")).otherwise(F.lit("warn"))
    checks = F.array(
        graded("not_null_ticket_id", "error", F.col("null_id")),
        graded("unique_ticket_id", "error", F.col("dup_rows")),
        graded("accepted_status_label", "warn", F.col("bad_label")),
        graded("not_null_created_at", "error", F.col("null_created")),
        graded("freshness", fresh_sev, F.when(F.col("fresh") == "pass", F.lit(0)).otherwise(F.lit(1))),
    )
    out = graded_rows.select(F.inline(checks))
    return with_run_ok(out).select("check_name", "severity", "failures", "verdict", "run_ok")


def layer_reconciliation(current: DataFrame, silver: DataFrame, summary: DataFrame,
                         daily: DataFrame, raw_users: DataFrame, staff: DataFrame, xref: DataFrame) -> DataFrame:
    """One row of cross-layer counts and whether they balance.

    ``current`` is one row per distinct non-null bronze ticket ID (its
    current version, with ``_bad``), so it gives both the bronze key count
    and the quarantined count in one aggregate.
    """
    parts = [
        current.agg(F.count("*").alias("bronze_ticket_keys"),
                    F.count_if(F.size("_bad") > 0).alias("quarantined_tickets")),
        silver.agg(F.count("*").alias("silver_tickets")),
        summary.agg(F.count("*").alias("summary_rows")),
        daily.agg(F.coalesce(F.sum("tickets_created"), F.lit(0)).cast("bigint").alias("daily_created_sum")),
        raw_users.agg(F.count("*").alias("raw_users"),
                      F.count_distinct(F.trim("id")).alias("distinct_user_ids")),
        staff.agg(F.count("*").alias("staff_rows")),
        xref.agg(F.count("*").alias("xref_rows")),
    ]
    out = combine_rows(*parts)
    balanced = ((F.col("silver_tickets") + F.col("quarantined_tickets") == F.col("bronze_ticket_keys"))
                & (F.col("summary_rows") == F.col("silver_tickets"))
                & (F.col("daily_created_sum") == F.col("silver_tickets"))
                & (F.col("xref_rows") == F.col("staff_rows")))
    return out.select("bronze_ticket_keys", "quarantined_tickets", "silver_tickets", "summary_rows",
                      "daily_created_sum", "raw_users", "distinct_user_ids", "staff_rows", "xref_rows",
                      balanced.alias("balanced"))


def status_priority_distribution(silver: DataFrame) -> DataFrame:
    """Tickets by status and priority label, with the open flag and spam count."""
    counts = distribution(silver, ["status_label", "priority_label"], spam_tickets=F.count_if(F.col("is_spam")))
    return counts.select(
        "status_label", "priority_label", F.col("status_label").isin(*OPEN_LABELS).alias("is_open"),
        F.col("count").alias("tickets"), "spam_tickets")


def ticket_time_ranges(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Creation, update and emission ranges plus tickets dated after ``as_of``."""
    from silverline.functions.times import ntz_timestamp
    now = ntz_timestamp(as_of)
    return silver.agg(
        F.min("created_at").alias("min_created_at"), F.max("created_at").alias("max_created_at"),
        F.min("updated_at").alias("min_updated_at"), F.max("updated_at").alias("max_updated_at"),
        F.max("_airbyte_emitted_at").alias("max_emitted_at"),
        F.count_if((F.col("created_at") > now) | (F.col("updated_at") > now)).alias("future_rows"),
    )


def duplicate_ticket_keys(bronze: DataFrame, n: int = 20) -> DataFrame:
    """Raw ticket IDs with the most landed rows and their distinct payload counts.

    Distinct payloads are counted over a SHA-256 digest of each payload,
    so the shuffle carries 32-byte digests instead of whole documents.
    """
    digests = bronze.where(F.col("ticket_id").isNotNull()).select(
        "ticket_id", F.sha2(F.col("_raw_json"), 256).alias("_d"))
    per = digests.groupBy("ticket_id").agg(F.count("*").alias("rows"),
                                           F.count_distinct("_d").alias("distinct_payloads"))
    order = [F.col("rows").desc(), F.col("ticket_id").try_cast("decimal(38,0)").asc(), F.col("ticket_id").asc()]
    return duplicate_keys(per, "ticket_id", n, order).select("ticket_id", "rows", "distinct_payloads")


# ---------------------------------------------------------------- jobs

def _ticket_layers(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF):
    from silverline.plans.tickets import load_bronze, silver_tickets
    bronze = load_bronze(spark, data_dir)
    silver = materialize(spark, silver_tickets(bronze, as_of), "silver_tickets")
    return bronze, silver


def gold_expression_checks_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Row-rule checks on the gold marts: non-negative counts, percentages in range, open flag."""
    from silverline.plans.tickets import daily_metrics, sla_performance, ticket_summary
    _, silver = _ticket_layers(spark, data_dir, as_of)
    return gold_expression_checks(ticket_summary(silver, as_of), daily_metrics(silver, as_of),
                                  sla_performance(silver, as_of))


def ticket_freshness_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Freshness grade of silver tickets from the age of the newest emitted row."""
    from silverline.plans.tickets import silver_full_load
    return freshness(silver_full_load(spark, data_dir, as_of), "_airbyte_emitted_at", as_of)


def staff_contract_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff table checked against its declared types, required columns and text lengths."""
    from silverline.plans.staff import staff_full_load
    return contract_report(staff_full_load(spark, data_dir), STAFF_CONTRACT)


def staff_not_null_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Not-null tests on the staff and cross-reference required columns."""
    from silverline.plans.staff import staff_full_load, staff_xref
    staff = materialize(spark, staff_full_load(spark, data_dir, as_of), "silver_staff")
    return staff_not_null(staff, staff_xref(staff, as_of))


def sla_grain_unique_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Repeated (period, type, group, category) keys in the SLA mart; empty when the grain holds."""
    from silverline.plans.tickets import silver_full_load, sla_performance
    sla = sla_performance(silver_full_load(spark, data_dir, as_of), as_of)
    return unique_combination(sla, ["period_start", "period_type", "group_id", "category"])


def layer_reconciliation_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Row counts across bronze, silver, gold and staff layers and whether they balance."""
    from silverline.functions.times import ntz_timestamp
    from silverline.plans.staff import staff_full_load, staff_xref
    from silverline.plans.tickets import current_versions, daily_metrics, load_bronze, ticket_summary, typed_tickets
    from silverline.sources.raw import read_raw
    current = materialize(spark, current_versions(load_bronze(spark, data_dir)), "ticket_current_versions")
    silver = materialize(spark, typed_tickets(current.where(F.size("_bad") == 0), ntz_timestamp(as_of)),
                         "silver_tickets")
    staff = materialize(spark, staff_full_load(spark, data_dir, as_of), "silver_staff")
    return layer_reconciliation(current, silver, ticket_summary(silver, as_of), daily_metrics(silver, as_of),
                                read_raw(spark, data_dir, "dir_users_raw"), staff, staff_xref(staff, as_of))


def daily_calendar_gaps_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Whether the daily metrics calendar has a row for every day between its first and last date."""
    from silverline.plans.tickets import daily_metrics, silver_full_load
    return calendar_gaps(daily_metrics(silver_full_load(spark, data_dir, as_of), as_of), "metric_date")


def unmapped_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, priority and source codes that decode to Unknown, with ticket counts."""
    from silverline.plans.tickets import silver_full_load
    return unmapped_codes(silver_full_load(spark, data_dir))


def ticket_status_accepted_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver tickets whose status label is outside the four known states."""
    from silverline.plans.tickets import label_warnings, silver_full_load
    return label_warnings(silver_full_load(spark, data_dir))


def run_checks_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The silver ticket data tests graded pass, warn or error, with run_ok for the caller."""
    from silverline.plans.tickets import silver_full_load
    return run_checks(silver_full_load(spark, data_dir, as_of), as_of)


def profile_ticket_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and non-null counts with the null percentage for every silver ticket column."""
    from silverline.plans.tickets import silver_full_load
    return profile_nulls(silver_full_load(spark, data_dir))


def duplicate_ticket_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty raw ticket IDs with the most landed rows and their distinct payload counts."""
    from silverline.plans.tickets import load_bronze
    return duplicate_ticket_keys(load_bronze(spark, data_dir))


def ticket_value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each label, type and category value in silver tickets, NULL included."""
    from silverline.plans.tickets import silver_full_load
    return value_counts(silver_full_load(spark, data_dir),
                        ["status_label", "priority_label", "source_label", "ticket_type", "category"],
                        count_name="tickets")


def ticket_time_ranges_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Ranges of silver ticket creation, update and emission times, and future-dated tickets."""
    from silverline.plans.tickets import silver_full_load
    return ticket_time_ranges(silver_full_load(spark, data_dir, as_of), as_of)


def ticket_json_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys used across raw ticket payloads, with counts and first appearance."""
    from silverline.session import use_utc
    from silverline.sources.raw import read_raw
    use_utc(spark)
    keys = json_keys(read_raw(spark, data_dir, "desk_tickets_raw"), "_airbyte_data", "_airbyte_emitted_at")
    return keys.select("json_key", "payloads", F.col("first_seen").alias("first_emitted_at"))


def ticket_status_priority_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver tickets by status and priority label with open flag and spam count."""
    from silverline.plans.tickets import silver_full_load
    return status_priority_distribution(silver_full_load(spark, data_dir))
