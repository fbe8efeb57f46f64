"""Support groups over time: first responses by month, and profiles that add up to longer periods.

A profile holds a group's month in a few kilobytes: exact counts, a
HyperLogLog sketch of the requesters and a KLL sketch of resolution times.
Sketches merge, so quarters and years come from stored profiles without
reading a ticket again, and a requester of several months counts once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.config import AS_OF
from silverline.functions import percent, round_tenths
from silverline.functions.codes import FINISHED_LABELS
from silverline.functions.numbers import elapsed_micros, micros_to_hours, sum_micros
from silverline.functions.times import ntz_timestamp
from silverline.plans.common import materialize
from silverline.plans.reports import first_response_times
from silverline.plans.tickets import silver_full_load
from silverline.sources.raw import read_raw

#: Sizes of the sketches: about 1 % error of distinct counts, and half a percent of ranks.
REQUESTER_BITS, HOURS_K = 13, 800
PERIODS = ("month", "quarter", "year")


def monthly_profiles(silver: DataFrame) -> DataFrame:
    """One profile per month of creation and support group; tickets without a group form one."""
    hours = elapsed_micros(F.col("updated_at"), F.col("created_at")) / F.lit(3.6e9)
    finished = F.col("status_label").isin(*FINISHED_LABELS) & F.col("updated_at").isNotNull()
    return silver.where("created_at is not null").groupBy(F.trunc("created_at", "month").alias("month_start"), "group_id").agg(
        F.count("*").alias("tickets"), F.hll_sketch_agg("requester_id", REQUESTER_BITS).alias("requesters"),
        F.count_if(finished).alias("finished"), F.kll_sketch_agg_double(F.when(finished, hours), HOURS_K).alias("hours"))


def period_report(profiles: DataFrame) -> DataFrame:
    """Tickets, distinct requesters and typical resolution times for every month, quarter and year."""
    periods = F.inline(F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("month_start", p).alias("period_start")) for p in PERIODS]))
    merged = profiles.select("*", periods).groupBy("period_type", "period_start", "group_id").agg(
        F.sum("tickets").alias("tickets"), F.hll_union_agg("requesters").alias("requesters"), F.sum("finished").alias("finished"),
        F.kll_merge_agg_double("hours").alias("hours"))
    quantile = lambda rank: F.when(F.col("finished") > 0, F.kll_sketch_get_quantile_double("hours", F.lit(rank)))
    return merged.select(
        "period_type", "period_start", "group_id", "tickets", F.hll_sketch_estimate("requesters").alias("requesters"), "finished",
        quantile(0.5).alias("median_hours"), quantile(0.9).alias("p90_hours"))


def support_period_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly profiles and derive all periods from them."""
    return period_report(materialize(spark, monthly_profiles(silver_full_load(spark, data_dir)), "support_profiles"))


def first_response_performance(silver: DataFrame, stats: DataFrame, as_of: datetime) -> DataFrame:
    """Monthly first-response compliance and mean response time, overall and by support group.

    A ticket without a response is measured at ``as_of``; one without a
    deadline can't miss it.
    """
    response = F.col("first_response_at")
    late = F.coalesce(response, ntz_timestamp(as_of)) > F.col("first_response_due_by")
    rows = first_response_times(silver, stats).join(
        silver.select("ticket_id", "group_id", "first_response_due_by"), "ticket_id").where("created_at is not null").select(
        F.trunc("created_at", "month").alias("month_start"), "group_id", response.isNotNull().alias("answered"),
        F.coalesce(~late, F.lit(True)).alias("met"), elapsed_micros(response, F.col("created_at")).alias("micros"))
    slices = rows.groupingSets([["month_start"], ["month_start", "group_id"]], "month_start", "group_id").agg(
        F.count("*").alias("tickets"), F.count_if("answered").alias("answered"), F.count_if("met").alias("sla_met"),
        sum_micros(F.col("micros")).alias("micros"), F.grouping("group_id").alias("overall"))
    mean = micros_to_hours(F.col("micros")) / F.col("answered").cast("decimal(20,0)")
    return slices.where("overall = 1 or group_id is not null").select(
        "month_start", "group_id", "tickets", "answered", "sla_met", (F.col("tickets") - F.col("sla_met")).alias("sla_breached"),
        percent(F.col("sla_met"), F.col("tickets")).alias("sla_pct"),
        F.when(F.col("answered") > 0, round_tenths(mean)).alias("mean_response_hours"))


def first_response_performance_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Write the monthly first-response table."""
    silver = materialize(spark, silver_full_load(spark, data_dir, as_of), "silver_tickets")
    stats = read_raw(spark, data_dir, "desk_ticket_stats_raw")
    return materialize(spark, first_response_performance(silver, stats, as_of), "gold_first_response_performance")
