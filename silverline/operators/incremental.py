"""Incremental loading: high-water marks and merges that never delete.

Parquet tables have no MERGE, so a merge returns the new table as a
DataFrame; the caller writes it to a new location (see
:mod:`silverline.sources.store`).  One full-outer join on the key does the
update and the insert together.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions.times import ntz_timestamp

EPOCH = datetime(1970, 1, 1)


def high_water_mark(existing: DataFrame | None, column: str, default=EPOCH):
    """The stored maximum of ``column``; ``default`` for a missing or empty table.

    This is a single scalar, fetched once so it can be used as a literal
    filter (which lets the scan prune files and row groups).
    """
    if existing is None:
        return default
    value = existing.agg(F.max(column).alias("m")).first()["m"]
    return default if value is None else value


def after_watermark(source: DataFrame, cursor: Column | str, mark, lookback: timedelta | None = None) -> DataFrame:
    """Rows whose cursor is strictly after ``mark`` (minus an optional lookback)."""
    cur = F.col(cursor) if isinstance(cursor, str) else cursor
    if lookback is not None:
        mark = mark - lookback
    if source.select(cur).schema[0].dataType.typeName() == "timestamp_ntz":
        return source.where(cur > ntz_timestamp(mark))  # a plain literal would pass through the driver's time zone
    return source.where(cur > F.lit(mark))


def new_keys(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not stored yet (``NOT IN`` for non-null keys).

    The stored table is probed with the batch keys (a semi-join the
    batch side of which is small), and only the stored keys that match
    are then removed from the batch, so the stored table is not shuffled.
    """
    batch_keys = batch.select(*keys)
    seen = existing.select(*keys).join(batch_keys, list(keys), "left_semi")
    return batch.join(seen, list(keys), "left_anti")


def insert_missing(existing: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows unchanged plus batch rows with unseen keys."""
    if existing is None:
        return batch
    return existing.unionByName(new_keys(batch, existing, keys))


def replace_by_key(existing: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete stored rows whose key is in the batch, then insert the batch."""
    if existing is None:
        return batch
    kept = existing.join(batch.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(batch)


def merge_upsert(existing: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                 preserve: Sequence[str] = ()) -> DataFrame:
    """Update matched keys, insert new ones, never delete.

    A matched row takes every batch value, NULLs included (choice by row
    presence, not ``coalesce``), except the ``preserve`` columns, which
    keep their stored value.  Batch keys must be unique and non-null.

    The stored table is only probed, never shuffled whole: stored rows
    whose key is not in the batch pass through an anti-join against the
    batch keys, and the stored values to preserve come from a semi-join
    of the stored table with those keys.  When the batch (a day's
    changes) is small, adaptive execution broadcasts its keys from their
    measured size, so a large stored table is streamed rather than
    exchanged.
    """
    if existing is None:
        return batch
    cols = batch.columns
    batch_keys = batch.select(*keys)
    untouched = existing.join(batch_keys, list(keys), "left_anti").select(*cols)
    if not preserve:
        return untouched.unionByName(batch)
    kept = existing.join(batch_keys, list(keys), "left_semi").select(
        *keys, F.lit(True).alias("_in_store"), *[F.col(c).alias(f"_kept_{c}") for c in preserve])
    updated = batch.join(kept, list(keys), "left").select(*[
        F.when(F.col("_in_store").isNotNull(), F.col(f"_kept_{c}")).otherwise(F.col(c)).alias(c)
        if c in preserve else F.col(c) for c in cols])
    return untouched.unionByName(updated)

def with_audit(df: DataFrame, as_of, names: Sequence[str] = ("_loaded_at", "_updated_at"),
               ntz: bool = False) -> DataFrame:
    """Stamp audit columns with the run's ``as_of`` (a literal, never a clock read)."""
    from silverline.functions.times import ntz_timestamp, utc_timestamp

    stamp = ntz_timestamp(as_of) if ntz else utc_timestamp(as_of)
    return df.withColumns({n: stamp for n in names})


def incremental_entity(bronze: DataFrame, existing: DataFrame | None, keys: Sequence[str], cursor: str,
                       order: Sequence[Column], contract, mark_column: str, strategy: str = "merge",
                       preserve: Sequence[str] = ()) -> DataFrame:
    """The generic filter -> dedupe -> type -> merge recipe for one entity.

    * filter: with a stored table, keep raw rows whose ``cursor`` is after
      the stored maximum of ``mark_column`` (an empty store reads all);
    * dedupe: newest row per key under ``order``;
    * type: ``contract`` maps the deduplicated raw rows to the silver
      columns (a function of a DataFrame);
    * merge: ``merge`` updates and inserts (keeping ``preserve``),
      ``replace`` deletes matched keys then inserts.
    """
    if existing is not None:
        bronze = after_watermark(bronze, cursor, high_water_mark(existing, mark_column))
    from silverline.operators.dedupe import latest_per_key

    batch = contract(latest_per_key(bronze, list(keys), list(order)))
    if strategy == "merge":
        return merge_upsert(existing, batch, keys, preserve)
    if strategy == "replace":
        return replace_by_key(existing, batch, keys)
    raise ValueError("strategy must be 'merge' or 'replace'")
