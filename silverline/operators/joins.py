"""Lookups against keyed dimensions.

A lookup is a left equi-join against a table with one row per key, so it
never multiplies fact rows.  No side is forced to broadcast: adaptive
execution measures the shuffled dimension and broadcasts it only when it
is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise the
join stays a sort-merge join and skewed fact keys (a hot requester, NULL
keys) are split by adaptive skew-join handling.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, key: Column, dim: DataFrame, dim_key: str,
           columns: Mapping[str, str], spread_by: Column | None = None, salt: int = 1) -> DataFrame:
    """Add ``columns`` (dim column -> output name) from ``dim`` where ``key`` matches.

    ``dim`` must be unique on ``dim_key``.  Unmatched rows (and NULL keys)
    keep NULLs.  With ``spread_by`` (a row identifier), NULL keys are
    spread over many shuffle partitions instead of one; keys are then
    compared as text.  With ``salt > 1`` (needs ``spread_by``), every fact
    row also gets a deterministic salt in ``[0, salt)`` and each dimension
    row is replicated once per salt, so a key that holds a large share of
    the facts is split over ``salt`` partitions; the dimension side grows
    ``salt`` times, which is why this is meant for dimensions much smaller
    than the facts.
    """
    alias = f"_lk_{dim_key}_{'_'.join(columns.values())}"
    dim_col = F.col(dim_key) if spread_by is None else F.col(dim_key).cast("string")
    d = dim.select(dim_col.alias(f"{alias}_key"), *[F.col(src).alias(dst) for src, dst in columns.items()])
    if spread_by is None:
        cond = key == F.col(f"{alias}_key")
        joined = df.join(d, on=cond, how="left")
        return joined.drop(f"{alias}_key")
    with_key = df.withColumn(f"{alias}_probe", spread_null_key(key, spread_by)).withColumn(
        f"{alias}_has", key.isNotNull())
    cond = (F.col(f"{alias}_probe") == F.col(f"{alias}_key")) & F.col(f"{alias}_has")
    if salt > 1:
        with_key = with_key.withColumn(f"{alias}_salt", (F.abs(F.xxhash64(spread_by)) % salt).cast("int"))
        d = d.withColumn(f"{alias}_dsalt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        cond = cond & (F.col(f"{alias}_salt") == F.col(f"{alias}_dsalt"))
    joined = with_key.join(d, on=cond, how="left")
    return joined.drop(f"{alias}_probe", f"{alias}_has", f"{alias}_salt", f"{alias}_dsalt", f"{alias}_key")


def spread_null_key(key: Column, spread_by: Column, buckets: int = 64) -> Column:
    """A join key whose NULLs are spread over ``buckets`` distinct non-matching values.

    NULL keys never match, but a plain shuffle sends them all to one
    reducer.  Replacing them by a deterministic per-row value (from
    ``spread_by``) spreads them; callers also require the original key to
    be non-null in the join condition, so a spread value can never match.
    """
    filler = F.concat(F.lit("\u0000null:"), (F.abs(F.xxhash64(spread_by)) % buckets).cast("string"))
    return F.coalesce(key.cast("string"), filler)


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into a single row.

    The frames are stacked by name (each fills only its own columns) and
    collapsed with one aggregate, so no cartesian product is planned.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols += f.columns
    return stacked.agg(*[F.max(F.col(c)).alias(c) for c in cols])
