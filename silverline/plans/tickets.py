"""Service desk: raw ticket JSON -> typed, deduplicated silver tickets ->
gold summary, daily KPIs with backlog, and SLA compliance.

* Bronze exposes the twenty JSON members as text from one ``from_json``.
* Silver keeps each ticket's current version (latest emission, tie by the
  greater record ID), types it, and quarantines tickets whose current
  version holds a value that cannot be cast.
* Gold marts are pre-aggregated before any expansion: daily metrics are
  one aggregate of dated events (created, updated, released) joined to a
  calendar spine; backlogs are running sums of daily deltas (no tickets x
  days join); SLA slices are grouping sets over tickets pre-aggregated by
  (day, group, category).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.config import AS_OF, INCREMENTAL_CUTOVER
from silverline.functions import (
    PRIORITY_LABELS,
    SOURCE_LABELS,
    STATUS_LABELS,
    bool_from_text,
    bool_text_ok,
    clean_text,
    decode,
    iso_text_ok,
    json_has_key,
    json_text_members,
    long_from_text,
    long_text_ok,
    ntz_from_iso,
    percent,
    round_tenths,
)
from silverline.functions.codes import FINISHED_LABELS, KNOWN_STATUS_LABELS, OPEN_LABELS
from silverline.functions.numbers import hours_between, micros_to_hours
from silverline.functions.times import date_literal, ntz_timestamp
from silverline.operators.dedupe import latest_per_key
from silverline.operators.incremental import after_watermark, high_water_mark, merge_upsert
from silverline.operators.quality import accepted_values, not_null, unique
from silverline.operators.timeseries import fill_calendar, running_total
from silverline.plans.common import materialize, publish, require_empty
from silverline.session import run_folder, use_utc
from silverline.sources.keyed import KeyedTable
from silverline.sources.raw import read_raw

# The twenty JSON members of a ticket version, in bronze column order.
TICKET_FIELDS = [
    "id", "subject", "description", "status", "priority", "source", "requester_id",
    "responder_id", "group_id", "department_id", "category", "sub_category",
    "item_category", "type", "created_at", "updated_at", "due_by", "fr_due_by",
    "is_escalated", "spam",
]

BRONZE_TICKET_COLUMNS = ["ticket_id"] + TICKET_FIELDS[1:] + ["_airbyte_ab_id", "_airbyte_emitted_at", "_raw_json"]

# Typed fields: (bronze column, JSON key, kind).
TYPED_FIELDS = [
    ("ticket_id", "id", "long"),
    ("status", "status", "long"),
    ("priority", "priority", "long"),
    ("source", "source", "long"),
    ("requester_id", "requester_id", "long"),
    ("responder_id", "responder_id", "long"),
    ("group_id", "group_id", "long"),
    ("department_id", "department_id", "long"),
    ("is_escalated", "is_escalated", "bool"),
    ("spam", "spam", "bool"),
    ("created_at", "created_at", "time"),
    ("updated_at", "updated_at", "time"),
    ("due_by", "due_by", "time"),
    ("fr_due_by", "fr_due_by", "time"),
]

SILVER_TICKET_COLUMNS = [
    "ticket_id", "subject", "description", "status_code", "status_label", "priority_code",
    "priority_label", "source_code", "source_label", "ticket_type", "category", "sub_category",
    "item_category", "requester_id", "responder_id", "group_id", "department_id", "is_escalated",
    "is_spam", "created_at", "updated_at", "due_by", "first_response_due_by",
    "_airbyte_emitted_at", "_silver_loaded_at",
]

SUMMARY_COLUMNS = [
    "ticket_id", "subject", "status_label", "priority_label", "source_label", "ticket_type",
    "category", "sub_category", "requester_id", "responder_id", "group_id", "department_id",
    "is_escalated", "created_at", "created_date", "updated_at", "due_by", "first_response_due_by",
    "hours_since_created", "is_open", "is_resolution_sla_breached",
    "is_first_response_sla_breached", "_gold_built_at",
]

DAILY_COLUMNS = [
    "metric_date", "tickets_created", "tickets_resolved", "tickets_closed",
    "avg_hours_to_resolution", "open_ticket_backlog", "escalated_tickets_created",
    "high_urgent_tickets_created", "pct_resolved_same_day", "_gold_built_at",
]

# Counts by day that add up over tickets; those with an underscore only serve to derive others.
DAY_MEASURES = ["tickets_created", "escalated_tickets_created", "high_urgent_tickets_created", "_same_day",
                "_opened", "tickets_resolved", "_res_us", "tickets_closed", "_released"]

SLA_COLUMNS = [
    "period_start", "period_type", "group_id", "category", "total_tickets",
    "resolution_sla_met", "resolution_sla_breached", "resolution_sla_pct",
    "first_response_sla_met", "first_response_sla_breached", "first_response_sla_pct",
    "_gold_built_at",
]

CODE_FIELDS = ("status", "priority", "source")
_CHECKS = {"long": long_text_ok, "bool": bool_text_ok, "time": iso_text_ok}
_CASTS = {"long": long_from_text, "bool": bool_from_text, "time": ntz_from_iso}


# ---------------------------------------------------------------- bronze

def bronze_tickets(raw: DataFrame) -> DataFrame:
    """Each raw version's twenty members as text, with lineage and the raw payload.

    ``json_tuple`` parses each payload once.  Being a generator, it also
    keeps later filters on the extracted fields from being pushed beneath
    it, which would otherwise parse the payload a second time.
    """
    return raw.select(
        json_text_members("_airbyte_data", TICKET_FIELDS), "_airbyte_ab_id", "_airbyte_emitted_at",
        F.col("_airbyte_data").alias("_raw_json"),
    ).withColumnRenamed("id", "ticket_id")


# ---------------------------------------------------------------- casting

def bad_fields(bronze: DataFrame, codes_fit: bool = False) -> Column:
    """Array of (field, bad_value) for present values that cannot be cast.

    With ``codes_fit``, status, priority and source codes must also fit
    the 32 bits of their silver columns.
    """
    def ok(col: str, kind: str) -> Column:
        castable = _CHECKS[kind](F.col(col))
        return castable & F.col(col).try_cast("int").isNotNull() if codes_fit and col in CODE_FIELDS else castable

    items = [
        F.struct(F.lit(key).alias("field"), F.col(col).alias("bad_value"),
                 (F.col(col).isNotNull() & ~F.coalesce(ok(col, kind), F.lit(False))).alias("_bad"))
        for col, key, kind in TYPED_FIELDS
    ]
    return F.filter(F.array(*items), lambda s: s["_bad"])


def ticket_key(ticket_id: Column) -> Column:
    """One text per ticket however its number is written (7, "007"); an unreadable id stands for itself."""
    return F.coalesce(long_from_text(ticket_id).cast("string"), ticket_id)


def current_versions(bronze: DataFrame) -> DataFrame:
    """Each ticket's current version (latest emission, tie by greater record ID).

    Adds ``_bad`` (the uncastable fields of that version).
    """
    keyed = bronze.where(F.col("ticket_id").isNotNull()).drop("_raw_json")  # not carried through the shuffle
    current = latest_per_key(keyed, [ticket_key(F.col("ticket_id"))], [F.col("_airbyte_emitted_at").desc_nulls_last(),
                                                    F.col("_airbyte_ab_id").desc_nulls_last()])
    return current.withColumn("_bad", bad_fields(current, codes_fit=True))


def typed_tickets(current: DataFrame, loaded_at: Column, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Silver columns from castable current versions (plus any ``keep`` columns)."""
    def cast(col: str) -> Column:
        kind = next(k for c, _, k in TYPED_FIELDS if c == col)
        return _CASTS[kind](F.col(col))

    status, priority, source = (cast(c).try_cast("int") for c in CODE_FIELDS)
    return current.select(
        cast("ticket_id").alias("ticket_id"),
        clean_text("subject").alias("subject"),
        F.col("description"),
        status.alias("status_code"),
        decode(status, STATUS_LABELS).alias("status_label"),
        priority.alias("priority_code"),
        decode(priority, PRIORITY_LABELS).alias("priority_label"),
        source.alias("source_code"),
        decode(source, SOURCE_LABELS).alias("source_label"),
        clean_text("type").alias("ticket_type"),
        clean_text("category").alias("category"),
        clean_text("sub_category").alias("sub_category"),
        clean_text("item_category").alias("item_category"),
        cast("requester_id").alias("requester_id"),
        cast("responder_id").alias("responder_id"),
        cast("group_id").alias("group_id"),
        cast("department_id").alias("department_id"),
        cast("is_escalated").alias("is_escalated"),
        cast("spam").alias("is_spam"),
        cast("created_at").alias("created_at"),
        cast("updated_at").alias("updated_at"),
        cast("due_by").alias("due_by"),
        cast("fr_due_by").alias("first_response_due_by"),
        F.col("_airbyte_emitted_at"),
        loaded_at.alias("_silver_loaded_at"),
        *keep,
    )


def silver_tickets(bronze: DataFrame, as_of: datetime, existing: DataFrame | None = None,
                   mark: datetime | None = None) -> DataFrame:
    """Latest typed, labelled row per ticket; incremental when ``existing`` is given.

    Incremental runs read versions whose ``updated_at`` is strictly after
    the stored maximum, choose and type each ticket's current version the
    same way, and replace stored rows in every column.  A ticket whose
    current version cannot be cast is left out (and keeps any stored row).
    ``mark`` may pass the stored maximum when the caller already has it.
    """
    if existing is not None:
        mark = high_water_mark(existing, "updated_at") if mark is None else mark
        bronze = after_watermark(bronze, ntz_from_iso(F.col("updated_at")), mark)
    return silver_from_current(current_versions(bronze), as_of, existing)


def silver_from_current(current: DataFrame, as_of: datetime, existing: DataFrame | None = None) -> DataFrame:
    """Type the castable current versions and merge them over ``existing`` (every column replaced)."""
    batch = typed_tickets(current.where(F.size("_bad") == 0), ntz_timestamp(as_of))
    return merge_upsert(existing, batch, ["ticket_id"])


def quarantine_from_current(current: DataFrame) -> DataFrame:
    """Current versions that cannot be cast, with their bad (field, value) pairs."""
    return current.where(F.size("_bad") > 0).select(
        "ticket_id", "_airbyte_ab_id", "_airbyte_emitted_at", F.col("_bad").alias("bad_fields"))


def quarantined_tickets(bronze: DataFrame) -> DataFrame:
    """Tickets left out of silver: their current version has uncastable fields."""
    return current_versions(bronze).where(F.size("_bad") > 0).select(
        "ticket_id", "_airbyte_ab_id", "_airbyte_emitted_at", F.col("_bad.field").alias("bad_fields"))


def quarantine_ticket_casts(bronze: DataFrame) -> DataFrame:
    """Rejects: one row per (raw record, field) whose present value cannot be cast.

    Filtering comes first, so only the rare bad values are deduplicated
    (copies of a record share their ``_airbyte_ab_id``).
    """
    bad = bronze.select("_airbyte_ab_id", "ticket_id", "_airbyte_emitted_at",
                        F.explode(bad_fields(bronze)).alias("_b"))
    out = bad.select("_airbyte_ab_id", "ticket_id", F.col("_b.field").alias("field"),
                     F.col("_b.bad_value").alias("bad_value"), "_airbyte_emitted_at")
    return out.dropDuplicates(["_airbyte_ab_id", "field"])


# ---------------------------------------------------------------- gold

def _is_open(label: Column) -> Column:
    return label.isin(*OPEN_LABELS)


def ticket_summary(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Ticket detail with age, open flag and the two breach flags as of ``as_of``."""
    now = ntz_timestamp(as_of)
    is_open = _is_open(F.col("status_label"))
    return silver.select(
        "ticket_id", "subject", "status_label", "priority_label", "source_label", "ticket_type",
        "category", "sub_category", "requester_id", "responder_id", "group_id", "department_id",
        "is_escalated", "created_at", F.to_date("created_at").alias("created_date"), "updated_at",
        "due_by", "first_response_due_by",
        round_tenths(hours_between(now, F.col("created_at"))).alias("hours_since_created"),
        is_open.alias("is_open"),
        (F.col("due_by").isNotNull() & is_open & (now > F.col("due_by"))).alias("is_resolution_sla_breached"),
        (F.col("first_response_due_by").isNotNull() & (now > F.col("first_response_due_by")))
        .alias("is_first_response_sla_breached"),
        now.alias("_gold_built_at"),
    )


def daily_metrics(silver: DataFrame, as_of: datetime, backlog: str = "current") -> DataFrame:
    """KPIs for every calendar day from the first creation date to ``as_of``.

    ``backlog='current'``: tickets now Open or Pending created on or before
    the day.  ``backlog='historical'``: every ticket counts from its
    creation date until its ``greatest(created, updated)`` date unless it
    is still open.  Both are running sums of per-day deltas.

    One pass over the tickets gives counts by day; the calendar spine and
    the running sum then work on one row per day.
    """
    return metrics_by_day(day_measures(silver), as_of, backlog)


def day_measures(silver: DataFrame) -> DataFrame:
    """Counts by ``day`` from which the daily KPIs follow, as one row per day with any event.

    Each ticket emits up to three dated events (created, updated,
    released).  The counts of two sets of tickets add up to those of both;
    a column ``sign`` of -1 takes a ticket's share back.
    """
    created, updated = "to_date(created_at)", "to_date(updated_at)"
    events = silver.selectExpr(
        f"""inline(array(struct({created} as day, 'created' as event), struct({updated} as day, 'updated' as event),
            struct(if(status_label not in {OPEN_LABELS} and created_at is not null, if({created} > {updated}, {created}, {updated}), null) as day,
                   'released' as event)))""",
        "status_label", "priority_label", "is_escalated", f"status_label in {FINISHED_LABELS} and {created} = {updated} as same_day",
        "timestampdiff(microsecond, created_at, updated_at) as micros", "sign" if "sign" in silver.columns else "1 as sign")
    conditions = {
        "tickets_created": "event = 'created'", "escalated_tickets_created": "event = 'created' and is_escalated",
        "high_urgent_tickets_created": "event = 'created' and priority_label in ('High', 'Urgent')",
        "_same_day": "event = 'created' and same_day", "_opened": f"event = 'created' and status_label in {OPEN_LABELS}",
        "tickets_resolved": "event = 'updated' and status_label = 'Resolved'",
        "tickets_closed": "event = 'updated' and status_label = 'Closed'", "_released": "event = 'released'",
    }
    counts = {name: F.expr(f"sum(if({condition}, sign, 0))") for name, condition in conditions.items()}
    counts["_res_us"] = F.expr(f"sum(if({conditions['tickets_resolved']}, cast(sign * micros as decimal(20,0)), null))")
    return events.where("day is not null").groupBy("day").agg(*[counts[m].alias(m) for m in DAY_MEASURES])


def metrics_by_day(per_day: DataFrame, as_of: datetime, backlog: str = "current") -> DataFrame:
    """The KPIs of :func:`daily_metrics` from the counts of :func:`day_measures`."""
    if backlog not in ("current", "historical"):
        raise ValueError("backlog must be 'current' or 'historical'")
    daily = fill_calendar(per_day, "day", date_literal(as_of), DAY_MEASURES, name="metric_date",
                          starts=F.col("tickets_created") > 0)
    delta = F.col("_opened") if backlog == "current" else F.col("tickets_created") - F.col("_released")
    daily = running_total(daily.withColumn("_delta", delta), "metric_date", "_delta", "open_ticket_backlog")
    avg_hours = F.when(F.col("tickets_resolved") > 0, round_tenths(
        micros_to_hours(F.col("_res_us")) / F.col("tickets_resolved").cast("decimal(20,0)")))
    return daily.select(
        "metric_date",
        F.col("tickets_created").cast("bigint").alias("tickets_created"),
        F.col("tickets_resolved").cast("bigint").alias("tickets_resolved"),
        F.col("tickets_closed").cast("bigint").alias("tickets_closed"),
        avg_hours.alias("avg_hours_to_resolution"),
        F.col("open_ticket_backlog").cast("bigint").alias("open_ticket_backlog"),
        F.col("escalated_tickets_created").cast("bigint").alias("escalated_tickets_created"),
        F.col("high_urgent_tickets_created").cast("bigint").alias("high_urgent_tickets_created"),
        percent(F.col("_same_day"), F.col("tickets_created")).alias("pct_resolved_same_day"),
        ntz_timestamp(as_of).alias("_gold_built_at"),
    )


def open_backlog_by_group(silver: DataFrame, as_of: datetime, backlog: str = "current") -> DataFrame:
    """Per group and calendar day: tickets created and the open backlog.

    ``backlog`` has the same two meanings as in :func:`daily_metrics`:
    tickets now open created on or before the day, or every ticket from
    its creation until ``greatest(created, updated)`` unless still open.
    Each group's calendar runs from its first creation date to ``as_of``;
    tickets without a group are left out.  Tickets become dated events
    reduced to counts per (group, day) first, so a group holding a large
    share of all tickets is collapsed map-side; the calendar fill and
    running sum are windows partitioned by group over one row per day.
    """
    if backlog not in ("current", "historical"):
        raise ValueError("backlog must be 'current' or 'historical'")
    label = F.col("status_label")
    c, u = F.to_date("created_at"), F.to_date("updated_at")
    released = ~_is_open(label) & u.isNotNull() & c.isNotNull()
    events = silver.where(F.col("group_id").isNotNull()).select(
        "group_id", _is_open(label).alias("_open"),
        F.inline(F.array(
            F.struct(c.alias("day"), F.lit("c").alias("kind")),
            F.struct(F.when(released, F.greatest(c, u)).alias("day"), F.lit("g").alias("kind")),
        ))).where(F.col("day").isNotNull())
    is_c = F.col("kind") == "c"
    per_day = events.groupBy("group_id", "day").agg(
        F.count_if(is_c).alias("tickets_created"),
        F.count_if(is_c & F.col("_open")).alias("_opened"),
        F.count_if(F.col("kind") == "g").alias("_released"))
    filled = fill_calendar(per_day, "day", date_literal(as_of), ["tickets_created", "_opened", "_released"],
                           name="metric_date", starts=F.col("tickets_created") > 0, by=["group_id"])
    delta = F.col("_opened") if backlog == "current" else F.col("tickets_created") - F.col("_released")
    backlog = running_total(filled.withColumn("_delta", delta), "metric_date", "_delta", "open_ticket_backlog",
                            by=["group_id"])
    return backlog.select(
        "metric_date", "group_id", F.col("tickets_created").cast("bigint").alias("tickets_created"),
        F.col("open_ticket_backlog").cast("bigint").alias("open_ticket_backlog"))


def sla_outcomes(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Finished tickets with creation date and the two 'met' flags."""
    now = ntz_timestamp(as_of)
    return silver.where(F.col("status_label").isin(*FINISHED_LABELS)).select(
        F.to_date("created_at").alias("created_date"), "group_id", "category",
        (F.col("due_by").isNull() | (F.col("updated_at") <= F.col("due_by"))).alias("res_met"),
        (F.col("first_response_due_by").isNull() | (now <= F.col("first_response_due_by"))).alias("fr_met"),
    )


def sla_performance(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Weekly and monthly SLA compliance: overall, by group and by category.

    Tickets are first reduced to counts per (creation day, group,
    category) with map-side partial aggregation; only those counts are
    expanded into week and month periods and the three grouping sets, so
    the expansion works on a table bounded by days x groups x categories.
    Slices by group or category leave out NULL dimension values (grouping
    sets would otherwise repeat the overall row's key).
    """
    per_day = sla_outcomes(silver, as_of).groupBy("created_date", "group_id", "category").agg(
        F.count("*").alias("n"), F.count_if("res_met").alias("res_met"), F.count_if("fr_met").alias("fr_met"))
    periods = per_day.select(
        F.inline(F.array(
            F.struct(F.lit("week").alias("period_type"), F.trunc("created_date", "week").alias("period_start")),
            F.struct(F.lit("month").alias("period_type"), F.trunc("created_date", "month").alias("period_start")),
        )),
        "group_id", "category", "n", "res_met", "fr_met",
    )
    sliced = periods.groupingSets(
        [["period_type", "period_start"], ["period_type", "period_start", "group_id"],
         ["period_type", "period_start", "category"]],
        "period_type", "period_start", "group_id", "category",
    ).agg(
        F.sum("n").alias("total_tickets"), F.sum("res_met").alias("resolution_sla_met"),
        F.sum("fr_met").alias("first_response_sla_met"),
        F.grouping("group_id").alias("_gg"), F.grouping("category").alias("_gc"),
    )
    kept = sliced.where(~((F.col("_gg") == 0) & F.col("group_id").isNull())
                        & ~((F.col("_gc") == 0) & F.col("category").isNull()))
    total, res, fr = (F.col(c).cast("bigint") for c in ("total_tickets", "resolution_sla_met", "first_response_sla_met"))
    return kept.select(
        "period_start", "period_type", "group_id", "category",
        total.alias("total_tickets"),
        res.alias("resolution_sla_met"), (total - res).alias("resolution_sla_breached"),
        percent(res, total).alias("resolution_sla_pct"),
        fr.alias("first_response_sla_met"), (total - fr).alias("first_response_sla_breached"),
        percent(fr, total).alias("first_response_sla_pct"),
        ntz_timestamp(as_of).alias("_gold_built_at"),
    )


# ---------------------------------------------------------------- jobs

def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return bronze_tickets(read_raw(spark, data_dir, "desk_tickets_raw"))


def silver_full_load(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Silver tickets from the whole raw table (no stored state)."""
    return silver_tickets(load_bronze(spark, data_dir), as_of)


def bronze_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw ticket version with its twenty JSON members as text, lineage and raw payload."""
    return load_bronze(spark, data_dir)


def silver_tickets_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Full load: writes silver tickets and the quarantined tickets, then tests the key.

    The current versions are written once; the silver table (castable
    versions) and the quarantine (the rest, with their bad fields) both
    read that table, so the raw JSON is parsed once.  Tickets with labels
    outside the mapped set are listed in a table of warnings.
    """
    current = materialize(spark, current_versions(load_bronze(spark, data_dir)), "ticket_current_versions")
    materialize(spark, quarantine_from_current(current), "ticket_quarantine")
    silver = materialize(spark, silver_from_current(current, as_of), "silver_tickets")
    require_empty(not_null(silver, "ticket_id"), "silver_tickets.ticket_id not null")
    require_empty(unique(silver, "ticket_id"), "silver_tickets.ticket_id unique")
    materialize(spark, label_warnings(silver), "ticket_label_warnings")
    return silver


def silver_tickets_incremental_job(spark: SparkSession, data_dir: str, cutover: datetime = INCREMENTAL_CUTOVER,
                                   as_of: datetime = AS_OF) -> DataFrame:
    """Stored silver from versions emitted before ``cutover``, then one incremental merge.

    The merge rewrites only the parts of the stored table that hold tickets of the batch.
    """
    bronze = load_bronze(spark, data_dir)
    early = bronze.where(F.col("_airbyte_emitted_at") < ntz_timestamp(cutover))
    table = KeyedTable(spark, run_folder(spark, "silver_tickets"), ["ticket_id"])
    stored = table.merge(silver_tickets(early, cutover))
    mark = high_water_mark(stored, "updated_at")
    late = after_watermark(bronze, ntz_from_iso(F.col("updated_at")), mark)
    current = materialize(spark, current_versions(late), "ticket_current_versions")
    materialize(spark, quarantine_from_current(current), "ticket_quarantine")
    return table.merge(silver_from_current(current, as_of))


def quarantine_ticket_casts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects: every raw ticket field whose text cannot be cast to its silver type."""
    return materialize(spark, quarantine_ticket_casts(load_bronze(spark, data_dir)), "ticket_rejects")


def ticket_summary_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Gold ticket detail with age, open flag and breach flags as of the reporting instant."""
    return publish(spark, ticket_summary(silver_full_load(spark, data_dir, as_of), as_of), "gold_ticket_summary")


def daily_ticket_metrics_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Daily service-desk KPIs for every calendar day with the current-status open backlog."""
    def calendar_has_no_gaps(t):
        from silverline.operators.quality import calendar_gaps
        return calendar_gaps(t, "metric_date").where(~F.col("passed"))

    return publish(spark, daily_metrics(silver_full_load(spark, data_dir, as_of), as_of, backlog="current"),
                   "gold_daily_ticket_metrics", [calendar_has_no_gaps])


def daily_ticket_metrics_historical_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Daily service-desk KPIs with a backlog that releases finished tickets on their last update."""
    return daily_metrics(silver_full_load(spark, data_dir, as_of), as_of, backlog="historical")


def sla_performance_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Weekly and monthly SLA compliance overall, by group and by category."""
    def grain_is_unique(t):
        from silverline.operators.quality import unique_combination
        return unique_combination(t, ["period_start", "period_type", "group_id", "category"])

    return publish(spark, sla_performance(silver_full_load(spark, data_dir, as_of), as_of), "gold_sla_performance",
                   [grain_is_unique])


def open_backlog_by_group_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per group and day: tickets created and the current-status open backlog."""
    return open_backlog_by_group(silver_full_load(spark, data_dir, as_of), as_of)


def open_backlog_by_group_historical_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per group and day: tickets created and the backlog that releases finished tickets on their last update."""
    return open_backlog_by_group(silver_full_load(spark, data_dir, as_of), as_of, backlog="historical")


def label_warnings(silver: DataFrame) -> DataFrame:
    """Silver tickets whose status label is outside the four known states."""
    return accepted_values(silver, "status_label", KNOWN_STATUS_LABELS).select(
        "ticket_id", "status_code", "status_label")


# ---------------------------------------------------------------- schema evolution

def evolved_ticket_fields(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw versions into those from before the workspace fields existed and after.

    Old versions are shaped with the original columns only; new versions
    add ``workspace_id`` and ``impact``.  ``has_custom_fields`` is exact
    key presence (a key with a null value still counts).
    """
    base = raw.select(
        "_airbyte_ab_id",
        F.json_tuple("_airbyte_data", "id", "updated_at", "workspace_id", "custom_fields").alias(
            "ticket_id", "updated_at", "_ws", "_cf"),
        F.coalesce(json_has_key(F.col("_airbyte_data"), "custom_fields"), F.lit(False)).alias("has_custom_fields"),
        F.coalesce(json_has_key(F.col("_airbyte_data"), "workspace_id"), F.lit(False)).alias("_has_ws"),
    )
    is_new = F.col("_has_ws") | F.col("has_custom_fields")
    old = base.where(~is_new).select("_airbyte_ab_id", "ticket_id", "updated_at", "has_custom_fields")
    new = base.where(is_new).select(
        "_airbyte_ab_id", "ticket_id", "updated_at",
        long_from_text(F.col("_ws")).alias("workspace_id"),
        long_from_text(F.get_json_object(F.col("_cf"), "$.impact")).try_cast("int").alias("impact"),
        "has_custom_fields",
    )
    return old, new


def bronze_tickets_evolved_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store old versions, append new versions with added columns, read with schema merging."""
    from silverline.sources.landing import evolve_schema
    from silverline.sources.store import read_table

    use_utc(spark)
    old, new = evolved_ticket_fields(read_raw(spark, data_dir, "desk_tickets_raw"))
    path = run_folder(spark, "bronze_tickets_evolved")
    old.write.mode("overwrite").parquet(path)
    new.write.mode("append").parquet(path)
    stored = read_table(spark, path, merge_schema=True)
    types = dict(evolve_schema(old.limit(0), new.limit(0)).dtypes)
    columns = ["_airbyte_ab_id", "ticket_id", "updated_at", "workspace_id", "impact", "has_custom_fields"]
    return stored.select(*[F.col(c).cast(types[c]) for c in columns])
