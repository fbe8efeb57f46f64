"""Profiling reports: null counts, value counts, ranges, keys and duplicates.

Each report is computed in a single aggregation over the table (wide
``agg`` or ``unpivot`` + ``groupBy``), not one scan per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions.numbers import percent


def profile_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: total_rows, non_null and null_pct, from one aggregate."""
    cols = list(columns or df.columns)
    stats = df.agg(F.count("*").alias("_total"), *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("non_null"))
                     for i, c in enumerate(cols)])
    out = stats.select(F.col("_total").alias("total_rows"), F.inline(rows))
    return out.select(
        "column_name", "total_rows", "non_null",
        percent(F.col("total_rows") - F.col("non_null"), F.col("total_rows")).alias("null_pct"),
    )


def value_counts(df: DataFrame, columns: Sequence[str], value_name: str = "value",
                 count_name: str = "count") -> DataFrame:
    """(field, value, count) for several columns in one pass; NULL is its own value."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias(value_name)) for c in columns])))
    return stacked.groupBy("field", value_name).agg(F.count("*").alias(count_name))


def distribution(df: DataFrame, dims: Sequence[str | Column], **measures: Column) -> DataFrame:
    """Counts (plus any extra measures) by the given dimensions."""
    aggs = [F.count("*").alias("count")] + [m.alias(k) for k, m in measures.items()]
    return df.groupBy(*dims).agg(*aggs)


def profile_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Minimum and maximum of each column, in one row."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def json_keys(df: DataFrame, json_col: str, first_col: str, n: int = 50) -> DataFrame:
    """Distinct top-level JSON keys with payload count and earliest ``first_col``."""
    keys = df.select(F.explode(F.json_object_keys(F.col(json_col))).alias("json_key"), F.col(first_col))
    return (keys.groupBy("json_key").agg(F.count("*").alias("payloads"), F.min(first_col).alias("first_seen"))
            .orderBy("json_key").limit(n))


def duplicate_keys(df: DataFrame, key: str, n: int | None = 20, order: Sequence[Column] | None = None) -> DataFrame:
    """Keys held by more than one row, most frequent first (top ``n``).

    ``df`` is either raw rows or already-counted rows with a ``rows`` column.
    """
    out = df if "rows" in df.columns else df.groupBy(key).agg(F.count("*").alias("rows"))
    out = out.where(F.col("rows") > 1)
    out = out.orderBy(*(order or [F.col("rows").desc(), F.col(key).asc()]))
    return out.limit(n) if n else out
