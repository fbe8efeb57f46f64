"""Silver tickets kept up to date from newly landed versions alone.

The stored table gives the current version of every ticket ever seen, by the
same rule as the full load: the latest emission, tie by the greater record ID.
Loads only add versions and the current one is chosen on reading, so batches
may come in any order and any number of times, and no load writes the table
again.  Versions that cannot be cast stay in the table, marked with their bad
fields; they keep older versions out.  :func:`silver_of` and
:func:`quarantine_of` read the two sides.

Three loads feed it: a stream of landed files, monthly loads that also bring
the daily KPIs up to date, and a catch-up of versions that landed late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverline.config import AS_OF
from silverline.functions import round_tenths
from silverline.functions.numbers import hours_between
from silverline.functions.times import ntz_timestamp
from silverline.operators.dedupe import latest_per_key
from silverline.plans.common import materialize
from silverline.plans.tickets import (
    DAILY_COLUMNS, DAY_MEASURES, SILVER_TICKET_COLUMNS, bad_fields, bronze_tickets, day_measures, metrics_by_day, ticket_key,
    typed_tickets,
)
from silverline.session import run_folder, use_utc
from silverline.sources.keyed import KeyedTable, VersionTable
from silverline.sources.raw import read_raw

#: The first of each month from January 2024 to January 2025.
MONTHLY_RUNS = [datetime(2024 + m // 12, m % 12 + 1, 1) for m in range(13)]


# ---------------------------------------------------------------- the stored table

#: What the daily KPIs need to know of a version.
COUNTED = ["ticket_key", "_airbyte_ab_id", "_airbyte_emitted_at", "_silver_loaded_at", "bad_fields", "status_label", "priority_label",
           "is_escalated", "created_at", "updated_at"]


def newest_first() -> list[Column]:
    """The order of a ticket's versions; one that is stored twice stays as it was stored first."""
    return [F.col("_airbyte_emitted_at").desc(), F.col("_airbyte_ab_id").desc(), F.col("_silver_loaded_at").asc()]


def newest_version(versions: DataFrame) -> DataFrame:
    """One row per ticket."""
    return latest_per_key(versions.where("ticket_key is not null"), ["ticket_key"], newest_first())


def ticket_table(spark: SparkSession, root: str) -> VersionTable:
    return VersionTable(spark, root, ["ticket_key"], newest_version)


def typed_versions(raw: DataFrame) -> DataFrame:
    """Every raw version in the form of the stored table, still without its time of loading.

    ``ticket_key`` is NULL where the payload has no ticket ID.
    """
    bronze = bronze_tickets(raw)
    return typed_tickets(bronze, F.lit(None).cast("timestamp_ntz"), keep=[
        ticket_key(F.col("ticket_id")).alias("ticket_key"), "_airbyte_ab_id", bad_fields(bronze, codes_fit=True).alias("bad_fields")])


def version_rows(versions: DataFrame, loaded_at: datetime) -> DataFrame:
    """The current version of each ticket among new ones."""
    return newest_version(versions).withColumn("_silver_loaded_at", ntz_timestamp(loaded_at))


def silver_of(table: DataFrame) -> DataFrame:
    """Silver tickets: the current versions that can be cast."""
    return table.where(F.size("bad_fields") == 0).select(*SILVER_TICKET_COLUMNS)


def quarantine_of(table: DataFrame) -> DataFrame:
    """Tickets left out of silver, with the bad fields of their current version."""
    return table.where(F.size("bad_fields") > 0).select(
        F.col("ticket_key").alias("ticket_id"), "_airbyte_ab_id", "_airbyte_emitted_at", "bad_fields")


# ---------------------------------------------------------------- stream

def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def stream_tickets(spark: SparkSession, landing: str, root: str, checkpoint: str, raw_schema, max_files: int | None = None,
                   processing_time: str | None = None, now: Callable[[], datetime] = utc_now) -> StreamingQuery:
    """Add newly landed files to the stored table at ``root``.

    Ends once all landed files are read, or polls every ``processing_time``.
    A micro-batch that is tried again adds the same versions, which changes nothing that is read.
    """
    reader = spark.readStream.schema(raw_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))

    def merge(batch: DataFrame, _: int) -> None:
        ticket_table(spark, root).add(version_rows(typed_versions(batch), now()))

    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (reader.parquet(landing).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


# ---------------------------------------------------------------- daily KPIs

def landed_between(raw: DataFrame, since: datetime | None, until: datetime | None) -> DataFrame:
    """Raw rows emitted from ``since`` up to ``until``, the latter excluded; the scan skips all others."""
    emitted = F.col("_airbyte_emitted_at")
    raw = raw if since is None else raw.where(emitted >= ntz_timestamp(since))
    return raw if until is None else raw.where(emitted < ntz_timestamp(until))


def refresh_daily_metrics(spark: SparkSession, new: DataFrame, root: str, run_at: datetime) -> DataFrame:
    """Bring the stored tickets and their daily KPIs up to date; returns the days that changed.

    ``new`` holds the typed versions that landed since the last run.  Each
    ticket that they change takes back what its former version counted for
    and adds what the new one counts for, so older tickets aren't read.  The
    counts by day are additive and stored; KPIs and backlog follow from them.

    The KPIs are stored last and note that the run is done; repeated, it
    returns its logged changes.  A run that stopped before starts again from
    the tables as they were.
    """
    load, folder = run_at.isoformat(), f"run={run_at:%Y%m%dT%H%M%S}"
    table, metrics = ticket_table(spark, f"{root}/tickets"), KeyedTable(spark, f"{root}/daily_metrics", ["metric_date"], 1)
    log, counts = f"{root}/changes/{folder}", f"{root}/counts/{folder}"
    if metrics.has(load):
        return spark.read.parquet(log)
    counted = lambda versions, sign: versions.where(F.size("bad_fields") == 0).withColumn("sign", F.lit(sign))
    # Versions are stored as they come; only the few columns that count cross the network to find the newest.
    batch = table.add(new.withColumn("_silver_loaded_at", ntz_timestamp(run_at)), load).select(*COUNTED)
    stored = table.rows(before=load)
    if stored is None:
        signed = counted(newest_version(batch), 1)
    else:
        former = newest_version(stored.select(*COUNTED).join(batch.select("ticket_key"), "ticket_key", "left_semi"))
        former = materialize(spark, former, "former_ticket_versions")
        signed = counted(newest_version(former.unionByName(batch)), 1).unionByName(counted(former, -1))
    total, before = day_measures(signed), metrics.read()
    if before is not None:
        earlier = spark.read.parquet(f"{root}/counts/run={datetime.fromisoformat(metrics.loads()[-1]):%Y%m%dT%H%M%S}")
        types = dict(total.dtypes)
        total = total.unionByName(earlier).groupBy("day").agg(*[F.expr(f"cast(sum({m}) as {types[m]})").alias(m) for m in DAY_MEASURES])
    total.write.mode("overwrite").parquet(counts)
    now = materialize(spark, metrics_by_day(spark.read.parquet(counts), run_at), "daily_ticket_metrics")
    metric_changes(before, now, run_at).write.mode("overwrite").parquet(log)
    metrics.merge(now, lambda _, days: days, load)
    return spark.read.parquet(log)


def metric_changes(before: DataFrame | None, after: DataFrame, run_at: datetime) -> DataFrame:
    """Days whose KPIs are new, changed or gone: differences of the counts, new values of the rest."""
    values = [c for c in DAILY_COLUMNS if c not in ("metric_date", "_gold_built_at")]
    measured = ["avg_hours_to_resolution", "pct_resolved_same_day"]
    before = after.limit(0) if before is None else before
    old = before.select("metric_date", F.struct(*values).alias("old"))
    rows = after.select("metric_date", F.struct(*values).alias("new")).join(old, "metric_date", "full").where(
        ~F.col("old").eqNullSafe(F.col("new")))
    value = lambda side, c: F.coalesce(F.col(f"{side}.{c}"), F.lit(0))
    columns = {c: F.col(f"new.{c}") if c in measured else value("new", c) - value("old", c) for c in values}
    order = ["tickets_created", "tickets_resolved", "tickets_closed", "open_ticket_backlog", "escalated_tickets_created",
             "high_urgent_tickets_created", *measured]
    return rows.select(ntz_timestamp(run_at).alias("run_at"), "metric_date", *[columns[c].alias(c) for c in order])


def daily_ticket_metrics_incremental_job(spark: SparkSession, data_dir: str, runs: Sequence[datetime] = MONTHLY_RUNS,
                                         target: str | None = None) -> DataFrame:
    """Monthly loads that keep the daily KPIs up to date; returns every day that a load restated.

    The last load takes all rows that are left.  With a ``target`` folder,
    loads that it has seen aren't repeated.
    """
    use_utc(spark)
    versions = typed_versions(read_raw(spark, data_dir, "desk_tickets_raw"))
    root = target or run_folder(spark, "daily_metrics_loads")
    changes = [refresh_daily_metrics(spark, landed_between(versions, since, None if run_at == runs[-1] else run_at), root, run_at)
               for since, run_at in zip([None, *runs], runs)]
    return reduce(DataFrame.unionByName, changes)


# ---------------------------------------------------------------- late versions

def catch_up(spark: SparkSession, visible: DataFrame, root: str, run_at: datetime, since: datetime | None = None) -> DataFrame:
    """Load every visible version that no earlier run has loaded; returns the ledger rows of this run.

    A high-water mark on the time of update would skip versions at or below
    it.  The ledger holds the record ID of each loaded version instead, so
    late ones are found and loaded once.  ``is_late`` marks them; ``mark`` is
    the latest update that earlier runs had seen.  Where only versions emitted
    from ``since`` on are visible, older entries of the ledger aren't searched.
    """
    load, emitted = run_at.isoformat(), F.col("_airbyte_emitted_at")
    table, ledger = ticket_table(spark, f"{root}/tickets"), VersionTable(spark, f"{root}/ledger", ["_airbyte_ab_id"], lambda rows: rows)
    seen = ledger.read()
    if ledger.has(load):
        return ledger.rows(load)
    new = visible.repartition("_airbyte_ab_id")  # versions cross the network once, for both steps that follow
    if seen is not None:
        known = seen if since is None else seen.where(emitted >= ntz_timestamp(since))
        new = new.join(known.select("_airbyte_ab_id"), "_airbyte_ab_id", "left_anti")
    new = table.add(new.dropDuplicates(["_airbyte_ab_id"]).withColumn("_silver_loaded_at", ntz_timestamp(run_at)), load)
    mark = None if seen is None else seen.agg(F.max("updated_at")).first()[0]
    mark = F.lit(None).cast("timestamp_ntz") if mark is None else ntz_timestamp(mark)
    # A new version can only be outdone by one that was emitted no earlier.
    earliest = new.agg(F.min(emitted)).first()[0]
    rivals = table.rows() if earliest is None else table.rows().where(emitted >= ntz_timestamp(earliest))
    ticket = Window.partitionBy("ticket_key", F.when(F.col("ticket_key").isNull(), F.col("_airbyte_ab_id"))).orderBy(*newest_first())
    placed = rivals.select("_airbyte_ab_id", "ticket_key", "ticket_id", "updated_at", emitted, "_silver_loaded_at").withColumn(
        "place", F.row_number().over(ticket)).where(F.col("_silver_loaded_at") == ntz_timestamp(run_at))
    return ledger.add(placed.select(
        "_airbyte_ab_id", emitted, "ticket_id", "updated_at", ntz_timestamp(run_at).alias("run_at"), mark.alias("mark"),
        round_tenths(hours_between(mark, F.col("updated_at"))).alias("hours_behind"),
        ((F.col("place") == 1) & F.col("ticket_id").isNotNull()).alias("is_current"),
        (mark.isNotNull() & F.coalesce(F.col("updated_at") <= mark, F.lit(True))).alias("is_late")), load)


def late_ticket_catchup_job(spark: SparkSession, data_dir: str, runs: Sequence[datetime] = MONTHLY_RUNS,
                            target: str | None = None, lookback: timedelta = timedelta(days=7)) -> DataFrame:
    """Monthly loads that miss no version; returns the ones that came at or below the high-water mark.

    Each run searches what was emitted since ``lookback`` before the last one,
    for files that landed late; the ledger keeps out what was loaded then.
    """
    use_utc(spark)
    raw = read_raw(spark, data_dir, "desk_tickets_raw")
    versions = typed_versions(raw)
    root = target or run_folder(spark, "ticket_catchup")
    starts = [None, *[run_at - lookback for run_at in runs]]
    loaded = [catch_up(spark, landed_between(versions, start, None if run_at == runs[-1] else run_at), root, run_at, start)
              for start, run_at in zip(starts, runs)]
    return reduce(DataFrame.unionByName, loaded).where("is_late").select(
        "_airbyte_ab_id", "ticket_id", "updated_at", "run_at", "mark", "hours_behind", "is_current")


def stored_silver_tickets(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Silver tickets of a folder that one of the loads keeps, stamped with ``as_of``."""
    return silver_of(ticket_table(spark, root).read()).withColumn("_silver_loaded_at", ntz_timestamp(as_of))
