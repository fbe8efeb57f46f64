"""Who asks for support, and what was known when they did: tables that never look past a ticket's creation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions.codes import FINISHED_LABELS, OPEN_LABELS
from silverline.functions.numbers import elapsed_micros
from silverline.functions.times import ntz_timestamp
from silverline.operators.joins import spread_null_key
from silverline.operators.timeseries import sums_before
from silverline.plans import people, staff
from silverline.plans.common import materialize
from silverline.plans.history import staff_states
from silverline.plans.tickets import silver_full_load
from silverline.sources.raw import read_raw

HOUR_MICROS = 3.6e9
RECENT_MICROS = 720 * 3_600_000_000


def department_spells(states: DataFrame) -> DataFrame:
    """Since when and until when each person was in a department.

    The first spell has no start and the last no end, so every instant falls
    into exactly one spell of each person.
    """
    in_order = Window.partitionBy("ms_graph_id").orderBy("_source_updated_at")
    before = F.lag(F.struct("department")).over(in_order)
    moves = states.select("ms_graph_id", "department", "_source_updated_at", before.alias("before")).where(
        F.col("before").isNull() | ~F.col("before.department").eqNullSafe(F.col("department")))
    return moves.select(
        "ms_graph_id", "department", F.when(F.col("before").isNotNull(), F.col("_source_updated_at")).alias("since"),
        F.lead("_source_updated_at").over(in_order).alias("until"))


def department_support_demand(silver: DataFrame, desk_xref: DataFrame, spells: DataFrame, members: DataFrame) -> DataFrame:
    """Tickets per month and department of the requester at creation, and how many requesters have moved since."""
    now = members.select("ms_graph_id", F.col("department").alias("department_now"))
    requesters = desk_xref.select("source_user_id", "ms_graph_id").join(spells, "ms_graph_id").join(now, "ms_graph_id")
    tickets = silver.where("created_at is not null").select(
        F.trunc("created_at", "month").alias("month_start"), F.col("created_at").cast("timestamp").alias("at"),
        F.col("requester_id").isNotNull().alias("has_requester"), spread_null_key(F.col("requester_id"), F.col("ticket_id")).alias("requester"))
    then = (F.col("has_requester") & (F.col("requester") == F.col("source_user_id"))
            & (F.col("since").isNull() | (F.col("at") >= F.col("since"))) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
    moved = F.col("source_user_id").isNotNull() & ~F.col("department").eqNullSafe(F.col("department_now"))
    return tickets.join(requesters, then, "left").groupBy("month_start", "department").agg(
        F.count("*").alias("tickets"), F.count_if(moved).alias("moved_tickets"))


def _micros(time: Column) -> Column:
    return elapsed_micros(time, ntz_timestamp(datetime(1970, 1, 1)))


def _until_and_recently(events: DataFrame, tickets: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Per ticket and measure, the sum over events before its creation and over the last 720 hours before it."""
    probes = tickets.where(F.col(key).isNotNull()).select("ticket_id", key, F.inline(F.array(
        F.struct(F.col("created").alias("at"), F.lit(False).alias("past")),
        F.struct((F.col("created") - RECENT_MICROS).alias("at"), F.lit(True).alias("past")))))
    sums = sums_before(events.where(F.col(key).isNotNull()), probes, key, "at", measures)
    columns = []
    for m in measures:
        columns += [F.sum(F.when(~F.col("past"), F.col(m))).alias(m),
                    F.sum(F.when(F.col("past"), -F.col(m)).otherwise(F.col(m))).alias(f"recent_{m}")]
    return sums.groupBy("ticket_id").agg(*columns)


def ticket_features(silver: DataFrame) -> DataFrame:
    """One row per ticket: the load of its requester and group before it was created, and its outcome.

    Only tickets that existed, and resolutions that had happened, before a
    ticket count for it, so a model trained on these rows sees no future.
    """
    finished = F.col("status_label").isin(*FINISHED_LABELS)
    tickets = silver.where("created_at is not null").select(
        "ticket_id", "created_at", "requester_id", "group_id", _micros(F.col("created_at")).alias("created"),
        F.when(finished, _micros(F.col("updated_at"))).alias("done"), F.col("status_label").isin(*OPEN_LABELS).alias("is_open"))
    asked = tickets.select("requester_id", F.col("created").alias("at"), F.lit(1).cast("long").alias("tickets"))

    def event(at: Column, open_tickets: int, finished_tickets: int, micros: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(open_tickets).cast("long").alias("open"),
                        F.lit(finished_tickets).cast("long").alias("finished"), micros.cast("decimal(20,0)").alias("micros"))

    created, done, none = F.col("created"), F.col("done"), F.lit(0)
    events = F.when(done.isNotNull(), F.array(
        event(created, 1, 0, none), event(F.greatest(created, done), -1, 0, none), event(done, 0, 1, done - created)
    )).when(F.col("is_open"), F.array(event(created, 1, 0, none)))
    of_requester = _until_and_recently(asked, tickets, "requester_id", ["tickets"])
    of_group = _until_and_recently(tickets.select("group_id", F.inline(events)), tickets, "group_id", ["open", "finished", "micros"])
    mean = F.col("recent_micros").cast("double") / F.col("recent_finished") / HOUR_MICROS
    return tickets.join(of_requester, "ticket_id", "left").join(of_group, "ticket_id", "left").select(
        "ticket_id", "created_at", F.col("tickets").alias("requester_tickets"), F.col("recent_tickets").alias("requester_tickets_30d"),
        F.col("open").alias("group_open_tickets"), F.when(F.col("recent_finished") > 0, mean).alias("group_mean_hours_30d"),
        ((done - created) / HOUR_MICROS).alias("hours_to_resolution"))


# ---------------------------------------------------------------- jobs

def department_support_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tickets by the department that the requester belonged to when the ticket was created."""
    members = materialize(spark, staff.staff_full_load(spark, data_dir), "silver_staff")
    spells = department_spells(staff_states(staff.bronze_users(read_raw(spark, data_dir, "dir_users_raw"))))
    xref = people.desk_people_xref_full(spark, data_dir, members)
    return materialize(spark, department_support_demand(silver_full_load(spark, data_dir), xref, spells, members),
                       "gold_department_support_demand")


def ticket_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write what was known about requester and group when each ticket was created, with its resolution time."""
    silver = materialize(spark, silver_full_load(spark, data_dir), "silver_tickets")
    return materialize(spark, ticket_features(silver), "ticket_features")
