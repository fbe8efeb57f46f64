"""Landing raw records: envelopes, flat rows, append/overwrite syncs and
schema evolution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions.times import utc_timestamp
from silverline.operators.incremental import high_water_mark
from silverline.sources.store import read_if_exists, read_table


def land_envelope(records: DataFrame, id_col: Column, extracted_at: Column) -> DataFrame:
    """Wrap each record unaltered as (record ID, extraction time, JSON text)."""
    data = F.to_json(F.struct(*[F.col(f"`{c}`") for c in records.columns]))
    return records.select(id_col.alias("_airbyte_raw_id"), extracted_at.alias("_airbyte_extracted_at"),
                          data.alias("_airbyte_data"))


def land_flat(records: DataFrame, id_col: Column, extracted_at: Column, meta: Column | None = None) -> DataFrame:
    """Keep fields as columns and add record ID, extraction time and metadata."""
    meta = meta if meta is not None else F.lit("{}")
    return records.select(id_col.alias("_airbyte_raw_id"), extracted_at.alias("_airbyte_extracted_at"),
                          meta.alias("_airbyte_meta"), *[F.col(f"`{c}`") for c in records.columns])


def evolve_schema(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine tables by column name; columns missing on one side become NULL."""
    return old.unionByName(new, allowMissingColumns=True)


def sync_rows(source: DataFrame, bronze: DataFrame | None, cursor: str, start: datetime) -> DataFrame:
    """Source rows an append sync adds: strictly after the bronze cursor.

    The cursor is the stored maximum; an empty bronze table starts at
    ``start`` inclusive.
    """
    mark = high_water_mark(bronze, cursor, default=None)
    if mark is None:
        return source.where(F.col(cursor) >= utc_timestamp(start))
    return source.where(F.col(cursor) > F.lit(mark))


def sync(spark: SparkSession, source: DataFrame, bronze_path: str, cursor: str, start: datetime,
         mode: str = "append") -> DataFrame:
    """Run one sync into the bronze table at ``bronze_path`` and return the table.

    ``append`` adds rows past the cursor (duplicates kept); ``overwrite``
    replaces the table with the source rows from ``start``.
    """
    if mode == "overwrite":
        source.where(F.col(cursor) >= utc_timestamp(start)).write.mode("overwrite").parquet(bronze_path)
        return read_table(spark, bronze_path)
    if mode != "append":
        raise ValueError("mode must be 'append' or 'overwrite'")
    bronze = read_if_exists(spark, bronze_path)
    sync_rows(source, bronze, cursor, start).write.mode("append").parquet(bronze_path)
    return read_table(spark, bronze_path)
