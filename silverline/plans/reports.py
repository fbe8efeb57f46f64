"""Dashboard and spot-check queries over the gold marts.

Top-k reports order by the measure with a deterministic tiebreak, which
Spark plans as ``TakeOrderedAndProject`` (a per-partition top-k, then a
merge of at most k rows per partition).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.config import AS_OF
from silverline.functions import long_from_text, ntz_from_iso, percent, round_tenths
from silverline.functions.numbers import elapsed_micros, micros_to_hours, sum_micros
from silverline.functions.times import date_literal
from silverline.operators.joins import combine_rows
from silverline.plans.common import materialize
from silverline.sources.raw import read_raw
from silverline.sources.store import read_stored


def ordered_daily(daily: DataFrame) -> DataFrame:
    """Daily metrics in date order (presentation only)."""
    return daily.orderBy("metric_date")


def ordered_sla(sla: DataFrame) -> DataFrame:
    """SLA rows by period descending, type, then group and category with NULLs first (presentation only)."""
    return sla.orderBy(F.col("period_start").desc(), F.col("period_type").asc(),
                       F.col("group_id").asc_nulls_first(), F.col("category").asc_nulls_first())


def open_by_priority(summary: DataFrame) -> DataFrame:
    """Open tickets per priority label, largest first."""
    return (summary.where(F.col("is_open")).groupBy("priority_label")
            .agg(F.count("*").alias("open_tickets"), F.count_if("is_resolution_sla_breached").alias("breached"))
            .orderBy(F.col("open_tickets").desc(), F.col("priority_label").asc()))


def volume_trend(daily: DataFrame, grain: str = "week", n: int | None = 12) -> DataFrame:
    """Created, resolved and closed per period; the latest ``n`` periods, newest first."""
    name = {"week": "week_start", "month": "month_start", "day": "day"}[grain]
    period = F.col("metric_date") if grain == "day" else F.trunc("metric_date", grain)
    out = daily.groupBy(period.alias(name)).agg(
        F.sum("tickets_created").cast("bigint").alias("created"),
        F.sum("tickets_resolved").cast("bigint").alias("resolved"),
        F.sum("tickets_closed").cast("bigint").alias("closed"),
    ).orderBy(F.col(name).desc())
    return out.limit(n) if n else out


def volume_trend_monthly(daily: DataFrame) -> DataFrame:
    """Per calendar month over the whole history, with the mean open backlog."""
    return daily.groupBy(F.trunc("metric_date", "month").alias("month_start")).agg(
        F.sum("tickets_created").cast("bigint").alias("created"),
        F.sum("tickets_resolved").cast("bigint").alias("resolved"),
        F.sum("tickets_closed").cast("bigint").alias("closed"),
        round_tenths(F.sum("open_ticket_backlog").cast("decimal(20,0)") / F.count("*").cast("decimal(20,0)"))
        .alias("avg_open_backlog"),
    )


def sla_trend(sla: DataFrame, months: int = 12, weeks: int = 10) -> DataFrame:
    """Overall compliance for the latest months and weeks.

    The window runs over overall rows only: one row per period, a few
    hundred per type at most.
    """
    overall = sla.where(F.col("group_id").isNull() & F.col("category").isNull())
    w = Window.partitionBy("period_type").orderBy(F.col("period_start").desc())
    ranked = overall.withColumn("_r", F.row_number().over(w))
    keep = ((F.col("period_type") == "month") & (F.col("_r") <= months)) | (
        (F.col("period_type") == "week") & (F.col("_r") <= weeks))
    return ranked.where(keep).select("period_type", "period_start", "total_tickets", "resolution_sla_pct",
                                     "first_response_sla_pct")


def breached_tickets(summary: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` tickets past their resolution deadline, by ticket ID."""
    return (summary.where(F.col("is_resolution_sla_breached")).orderBy("ticket_id").limit(n)
            .select("ticket_id", "subject", "status_label", "priority_label", "due_by", "hours_since_created"))


def kpi_cards(summary: DataFrame, silver: DataFrame, sla: DataFrame, as_of: datetime) -> DataFrame:
    """Headline numbers in one row, each from its own one-row aggregate."""
    last_day = date_literal(as_of - timedelta(days=1))
    open_now = summary.agg(F.count_if("is_open").alias("open_tickets"))
    resolved = silver.where(F.col("status_label") == "Resolved")
    micros = elapsed_micros(F.col("updated_at"), F.col("created_at"))
    mean_res = resolved.agg(F.count("*").alias("_n"), sum_micros(micros).alias("_us")).select(
        F.when(F.col("_n") > 0, round_tenths(micros_to_hours(F.col("_us")) / F.col("_n").cast("decimal(20,0)")))
        .alias("mean_resolution_hours"))
    months = sla.where((F.col("period_type") == "month") & F.col("group_id").isNull() & F.col("category").isNull())
    latest = months.agg(F.max_by(F.struct("resolution_sla_met", "total_tickets"), "period_start").alias("_l"))
    latest_pct = latest.select(
        F.when(F.col("_l").isNotNull(), percent(F.col("_l.resolution_sla_met"), F.col("_l.total_tickets")))
        .alias("resolution_sla_pct_latest_month"))
    created = silver.agg(F.count_if(F.to_date("created_at") == last_day).alias("created_last_day"))
    return combine_rows(open_now, mean_res, latest_pct, created).select(
        "open_tickets", "mean_resolution_hours", "resolution_sla_pct_latest_month", "created_last_day")


def open_breakdown(summary: DataFrame) -> DataFrame:
    """Open tickets by priority x category and by priority x group."""
    open_t = summary.where(F.col("is_open"))
    sliced = open_t.groupingSets([["priority_label", "category"], ["priority_label", "group_id"]],
                                 "priority_label", "category", "group_id").agg(
        F.count("*").alias("open_tickets"), F.grouping("category").alias("_gc"))
    return sliced.select(
        F.when(F.col("_gc") == 0, F.lit("category")).otherwise(F.lit("group")).alias("dimension"),
        "priority_label", "category", "group_id", "open_tickets")


def top_by_volume(summary: DataFrame, dim: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest values of ``dim`` (NULL excluded), ties by value."""
    return (summary.where(F.col(dim).isNotNull()).groupBy(dim)
            .agg(F.count("*").alias("tickets"), F.count_if("is_open").alias("open_tickets"))
            .orderBy(F.col("tickets").desc(), F.col(dim).asc()).limit(n))


def workload(summary: DataFrame) -> DataFrame:
    """Assigned, backlog and breached tickets per responder agent and per group."""
    stacked = summary.select(
        F.inline(F.array(
            F.struct(F.lit("agent").alias("dimension"), F.col("responder_id").alias("member_id")),
            F.struct(F.lit("group").alias("dimension"), F.col("group_id").alias("member_id")),
        )), "is_open", "is_resolution_sla_breached")
    return stacked.where(F.col("member_id").isNotNull()).groupBy("dimension", "member_id").agg(
        F.count("*").alias("assigned"), F.count_if("is_open").alias("backlog"),
        F.count_if("is_resolution_sla_breached").alias("breached"))


def worst_sla(sla: DataFrame, dim: str = "group_id", period_type: str = "month", n: int = 10) -> DataFrame:
    """Lowest resolution compliance per group (or category), recomputed from summed counts."""
    other = "category" if dim == "group_id" else "group_id"
    rows = sla.where((F.col("period_type") == period_type) & F.col(dim).isNotNull() & F.col(other).isNull())
    sums = rows.groupBy(dim).agg(F.sum("total_tickets").cast("bigint").alias("total_tickets"),
                                 F.sum("resolution_sla_met").cast("bigint").alias("resolution_sla_met"))
    return (sums.withColumn("resolution_sla_pct", percent(F.col("resolution_sla_met"), F.col("total_tickets")))
            .orderBy(F.col("resolution_sla_pct").asc(), F.col(dim).asc()).limit(n))


def _newest_version() -> Column:
    return F.struct(F.col("_airbyte_emitted_at"), F.col("_airbyte_ab_id"))


def ticket_lookup(bronze: DataFrame) -> DataFrame:
    """Every raw version of the silver ticket with the most raw rows (ties by smaller ID).

    One aggregate per ticket counts its rows and checks that its current
    version (latest emission, then record ID) loads into silver; the single
    chosen ID is then matched against the raw rows.
    """
    from silverline.plans.tickets import bad_fields

    per = bronze.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(
        F.count("*").alias("_n"),
        F.max_by(F.size(bad_fields(bronze, codes_fit=True)) == 0, _newest_version()).alias("_loads"))
    top = (per.where(F.col("_loads")).orderBy(F.col("_n").desc(), F.col("ticket_id").try_cast("decimal(38,0)").asc(),
                                              F.col("ticket_id").asc())
           .limit(1).select(F.col("ticket_id").alias("_t")))
    hit = bronze.join(F.broadcast(top), F.col("ticket_id") == F.col("_t"), "left_semi")  # top holds one row
    return hit.select("_airbyte_ab_id", "_airbyte_emitted_at", "status", "updated_at")


def yesterday_metrics(daily: DataFrame, as_of: datetime) -> DataFrame:
    """The daily metrics row for the day before ``as_of``."""
    return daily.where(F.col("metric_date") == date_literal(as_of - timedelta(days=1))).select(
        "metric_date", "tickets_created", "tickets_resolved", "tickets_closed", "avg_hours_to_resolution",
        "open_ticket_backlog", "pct_resolved_same_day")


def first_response_times(silver: DataFrame, stats: DataFrame) -> DataFrame:
    """Per silver ticket: creation time and the earliest agent response in any of its timing records.

    Records without a readable response count for nothing, whatever their
    order of arrival; a ticket without a response keeps NULL.
    """
    answered = stats.select(F.json_tuple("_airbyte_data", "ticket_id", "first_responded_at").alias("ticket_id", "at"))
    answered = answered.select(long_from_text(F.col("ticket_id")).alias("ticket_id"), ntz_from_iso(F.col("at")).alias("at"))
    first = answered.where("ticket_id is not null and at is not null").groupBy("ticket_id").agg(F.min("at").alias("first_response_at"))
    return silver.select("ticket_id", "created_at").join(first, "ticket_id", "left")


def mean_time_to_first_response(silver: DataFrame, stats: DataFrame) -> DataFrame:
    """Mean hours from creation to the first response, per creation day plus an overall row.

    Only tickets that load into silver count; the overall row has a NULL
    day.  Built as one grouping-sets aggregate (per day, and the total).
    """
    t = first_response_times(silver, stats).select(
        F.to_date("created_at").alias("created_date"),
        elapsed_micros(F.col("first_response_at"), F.col("created_at")).alias("_us"),
        F.col("first_response_at").isNotNull().alias("_responded"))
    agg = t.groupingSets([["created_date"], []], "created_date").agg(
        F.count("*").alias("tickets"), F.count_if("_responded").alias("responded"),
        sum_micros(F.col("_us")).alias("_sum_us"), F.grouping("created_date").alias("_g"))
    mean = micros_to_hours(F.col("_sum_us")) / F.col("responded").cast("decimal(20,0)")
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("overall")).otherwise(F.lit("day")).alias("scope"),
        "created_date", F.col("tickets").cast("bigint").alias("tickets"),
        F.col("responded").cast("bigint").alias("responded"),
        F.when(F.col("responded") > 0, round_tenths(mean)).alias("mean_hours_to_first_response"),
    )


# ---------------------------------------------------------------- jobs

# Dashboards give ``built``, the folder of a daily build, and read its stored tables instead of the landed rows.
def _silver(spark: SparkSession, data_dir: str, built: str | None = None) -> DataFrame:
    from silverline.plans.tickets import silver_full_load
    return read_stored(spark, f"{built}/silver_tickets") if built else silver_full_load(spark, data_dir)


def _summary(spark: SparkSession, data_dir: str, built: str | None = None, as_of: datetime = AS_OF) -> DataFrame:
    from silverline.plans.tickets import ticket_summary
    return read_stored(spark, f"{built}/ticket_summary") if built else ticket_summary(_silver(spark, data_dir), as_of)


def _daily(spark: SparkSession, data_dir: str, built: str | None = None, as_of: datetime = AS_OF) -> DataFrame:
    from silverline.plans.tickets import daily_metrics
    return read_stored(spark, f"{built}/daily_ticket_metrics") if built else daily_metrics(_silver(spark, data_dir), as_of)


def _sla(spark: SparkSession, data_dir: str, built: str | None = None, as_of: datetime = AS_OF) -> DataFrame:
    from silverline.plans.tickets import sla_performance
    return read_stored(spark, f"{built}/sla_performance") if built else sla_performance(_silver(spark, data_dir), as_of)


def open_by_priority_job(spark: SparkSession, data_dir: str, built: str | None = None) -> DataFrame:
    """Open tickets per priority label with breach counts, largest first."""
    return open_by_priority(_summary(spark, data_dir, built))


def volume_trend_weekly_job(spark: SparkSession, data_dir: str, built: str | None = None) -> DataFrame:
    """Tickets created, resolved and closed per week for the latest twelve weeks."""
    return volume_trend(_daily(spark, data_dir, built), "week", 12)


def volume_trend_monthly_job(spark: SparkSession, data_dir: str, built: str | None = None) -> DataFrame:
    """Tickets created, resolved and closed per month with the mean open backlog."""
    return volume_trend_monthly(_daily(spark, data_dir, built))


def sla_trend_job(spark: SparkSession, data_dir: str, built: str | None = None) -> DataFrame:
    """Overall SLA compliance for the latest twelve months and ten weeks."""
    return sla_trend(_sla(spark, data_dir, built))


def breached_tickets_job(spark: SparkSession, data_dir: str, built: str | None = None) -> DataFrame:
    """The first ten open tickets past their resolution deadline, by ticket ID."""
    return breached_tickets(_summary(spark, data_dir, built))


def kpi_cards_job(spark: SparkSession, data_dir: str, built: str | None = None, as_of: datetime = AS_OF) -> DataFrame:
    """Dashboard headline numbers: open tickets, mean resolution hours, latest-month SLA, last-day volume."""
    from silverline.plans.tickets import sla_performance, ticket_summary
    if built:
        return kpi_cards(_summary(spark, data_dir, built), _silver(spark, data_dir, built), _sla(spark, data_dir, built), as_of)
    silver = materialize(spark, _silver(spark, data_dir), "silver_tickets")
    return kpi_cards(ticket_summary(silver, as_of), silver, sla_performance(silver, as_of), as_of)


def open_breakdown_job(spark: SparkSession, data_dir: str, built: str | None = None) -> DataFrame:
    """Open tickets by priority and category, and by priority and group."""
    return open_breakdown(_summary(spark, data_dir, built))


def top_categories_job(spark: SparkSession, data_dir: str, built: str | None = None) -> DataFrame:
    """The ten categories with the most tickets."""
    return top_by_volume(_summary(spark, data_dir, built), "category")


def top_groups_job(spark: SparkSession, data_dir: str, built: str | None = None) -> DataFrame:
    """The ten groups with the most tickets."""
    return top_by_volume(_summary(spark, data_dir, built), "group_id")


def agent_workload_job(spark: SparkSession, data_dir: str, built: str | None = None) -> DataFrame:
    """Assigned, backlog and breached tickets per responder agent and per group."""
    return workload(_summary(spark, data_dir, built))


def worst_sla_groups_job(spark: SparkSession, data_dir: str, built: str | None = None) -> DataFrame:
    """The ten groups with the lowest monthly resolution SLA compliance."""
    return worst_sla(_sla(spark, data_dir, built), "group_id", "month", 10)


def ticket_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw version of the silver ticket with the most landed rows."""
    from silverline.plans.tickets import load_bronze
    return ticket_lookup(load_bronze(spark, data_dir))


def yesterday_metrics_job(spark: SparkSession, data_dir: str, built: str | None = None, as_of: datetime = AS_OF) -> DataFrame:
    """The daily metrics row for the day before the reporting instant."""
    return yesterday_metrics(_daily(spark, data_dir, built, as_of), as_of)


def mean_time_to_first_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours from creation to the first response, per creation day and overall."""
    return mean_time_to_first_response(_silver(spark, data_dir), read_raw(spark, data_dir, "desk_ticket_stats_raw"))


