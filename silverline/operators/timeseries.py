"""Calendar spines, densification and running totals.

Running totals are taken only after aggregating to one row per day, so
the unpartitioned window sees at most one row per calendar day however
large the input is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_spine(df: DataFrame, date_col: Column, end_date, name: str = "day") -> DataFrame:
    """Every date from the earliest ``date_col`` to ``end_date`` inclusive.

    No input rows, or an earliest date after ``end_date``, gives no rows.
    """
    end = F.lit(end_date).cast("date")
    bounds = df.agg(F.min(date_col).alias("_first"))
    return (
        bounds.where(F.col("_first").isNotNull() & (F.col("_first") <= end))
        .select(F.explode(F.sequence(F.col("_first"), end)).alias(name))
    )


def fill_calendar(per_day: DataFrame, day: str, end_date, measures: Sequence[str], name: str = "day",
                  starts: Column | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Gap-free calendar from sparse per-day rows, in one pass over them.

    Each row expands to itself plus the empty days before the next row
    (``lead``), the last one up to ``end_date``; measures are kept on the
    row's own day and are 0 on the filled days.  The calendar starts at
    the earliest day where ``starts`` is true (every row by default) and
    ends at ``end_date``; no qualifying row gives no rows.  Both windows
    see one row per day, so they stay small however large the input was.
    With ``by``, each value of those columns gets its own calendar (the
    windows are partitioned by them, still one row per day each).
    """
    end = F.lit(end_date).cast("date")
    starts = F.lit(True) if starts is None else starts
    src = per_day.withColumn("_start", starts).select(
        *by, F.col(day).alias("_day"), "_start", *[F.col(m).alias(f"_m{i}") for i, m in enumerate(measures)])
    ordered = Window.partitionBy(*by).orderBy("_day")
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = (src.withColumn("_first", F.min(F.when(F.col("_start"), F.col("_day"))).over(everything))
              .withColumn("_next", F.lead("_day").over(ordered)))
    stop = F.least(F.coalesce(F.date_sub("_next", 1), end), end)
    expanded = marked.where(F.col("_day") <= end).select(
        F.explode(F.sequence(F.col("_day"), stop)).alias("_cal"), "*")
    own = F.col("_cal") == F.col("_day")
    return expanded.where(F.col("_cal") >= F.col("_first")).select(
        *by, F.col("_cal").alias(name),
        *[F.when(own, F.col(f"_m{i}")).otherwise(F.lit(0)).alias(m) for i, m in enumerate(measures)])


def densify(spine: DataFrame, day: str, parts: Sequence[tuple[DataFrame, str]],
            fill_zero: Sequence[str]) -> DataFrame:
    """Left-join per-day aggregates onto the spine; missing counts become 0.

    Each part is ``(aggregate, its day column)``.  Each aggregate holds one
    row per day, so the joins never multiply rows.
    """
    out = spine
    for agg, agg_day in parts:
        out = out.join(agg.withColumnRenamed(agg_day, day), on=day, how="left")
    return out.fillna(0, subset=list(fill_zero))


def running_total(daily: DataFrame, order_col: str, value_col: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Cumulative sum of ``value_col`` in ``order_col`` order (one row per day, per ``by`` value)."""
    w = Window.partitionBy(*by).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn(out, F.sum(value_col).over(w))


DAY_MICROS = 86_400_000_000


def sums_before(events: DataFrame, probes: DataFrame, key: str, at: str, measures: Sequence[str]) -> DataFrame:
    """Every probe with the sums of ``measures`` over the events of its key strictly before it.

    ``at`` holds microseconds.  Whole days are summed first and added up over
    one row per key and day; only events of the probe's own day are then
    ordered one by one, so a key that holds most events is split by day.
    """
    rows = events.select(key, at, *measures, F.lit(False).alias("_asks")).unionByName(
        probes.withColumn("_asks", F.lit(True)), allowMissingColumns=True).withColumn("_day", F.floor(F.col(at) / DAY_MICROS))
    days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = rows.groupBy(key, "_day").agg(*[F.sum(m).alias(m) for m in measures]).select(
        key, "_day", *[F.sum(m).over(days).alias(f"_{m}") for m in measures])
    same_day = Window.partitionBy(key, "_day").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumns({m: F.sum(m).over(same_day) for m in measures}).where("_asks").join(earlier_days, [key, "_day"])
    total = {m: F.coalesce(m, F.lit(0)) + F.coalesce(f"_{m}", F.lit(0)) for m in measures}
    return found.select(*probes.columns, *[value.alias(m) for m, value in total.items()])
