"""Catalog reports over landed tables: inventory, column catalog, samples.

Each table is scanned once per report: row counts, null counts and
observed string lengths come from one aggregate per table, then the
per-column results are unpivoted with ``inline``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def catalog_tables(spark: SparkSession, prefix: str = "", database: str | None = None) -> dict[str, DataFrame]:
    """Tables and views registered in the Spark catalog whose name starts with ``prefix``."""
    listed = spark.catalog.listTables(database) if database else spark.catalog.listTables()
    return {t.name: spark.table(t.name if t.isTemporary or not database else f"{database}.{t.name}")
            for t in listed if t.name.startswith(prefix)}


def table_inventory(tables: Mapping[str, DataFrame], prefix: str = "") -> DataFrame:
    """Tables whose name starts with ``prefix`` (case-sensitive), with row counts
    and the number of listed tables sharing each name prefix."""
    names = sorted(n for n in tables if n.startswith(prefix))
    counts = _union([tables[n].agg(F.count("*").alias("rows")).select(F.lit(n).alias("table_name"), "rows")
                     for n in names])
    with_prefix = counts.withColumn("prefix", F.substring_index("table_name", "_", 1))
    # one row per listed table, so the window is tiny
    per_prefix = F.count("*").over(Window.partitionBy("prefix"))
    return with_prefix.select("table_name", "prefix", "rows", per_prefix.alias("tables_with_prefix"))


def column_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per top-level column of each table, with observed lengths and null counts."""
    frames = []
    for name in sorted(tables):
        df = tables[name]
        fields = df.schema.fields
        aggs = []
        for i, f in enumerate(fields):
            c = F.col(f"`{f.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.max(F.char_length(c)).alias(f"l{i}"))
        stats = df.agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(None).cast("int").alias("character_maximum_length"),
                F.lit(None).cast("int").alias("numeric_precision"),
                F.lit(None).cast("int").alias("numeric_scale"),
                F.lit("YES").alias("is_nullable"),
                F.lit(None).cast("string").alias("column_default"),
                F.lit(i + 1).alias("ordinal_position"),
                (F.col(f"l{i}") if isinstance(f.dataType, T.StringType) else F.lit(None)).cast("int")
                .alias("observed_max_length"),
                F.col(f"n{i}").cast("bigint").alias("null_count"),
            ) for i, f in enumerate(fields)
        ])
        frames.append(stats.select(F.inline(rows)))
    return _union(frames)


def as_csv_safe(df: DataFrame) -> DataFrame:
    """Nested columns rendered as JSON text so the table can be written as CSV."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        nested = isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
        cols.append(F.to_json(c).alias(f.name) if nested else c)
    return df.select(*cols)


def first_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by the first column, ties by the row as JSON text (a top-k)."""
    first = df.columns[0]
    j = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    return (df.select("*", j.alias("_row_json"))
            .orderBy(F.col(f"`{first}`").asc(), F.col("_row_json").asc()).limit(n))


def export_sample(tables: Mapping[str, DataFrame], out_dir: str | None,
                  n: int = 10) -> DataFrame:
    """Sample each non-empty table; optionally write one CSV (with header) per table.

    The few sampled rows are checkpointed, so that each table is read once.
    Returns (table_name, row_no, first_value, row_json) for all samples.
    """
    frames = []
    for name in sorted(tables):
        df = tables[name]
        sample = first_rows(df, n).checkpoint()
        if out_dir is not None and not sample.isEmpty():
            as_csv_safe(sample.drop("_row_json")).coalesce(1).write.mode("overwrite").option(
                "header", "true").csv(f"{out_dir.rstrip('/')}/{name}")
        first = df.columns[0]
        rn = F.row_number().over(Window.orderBy(F.col(f"`{first}`").asc(), F.col("_row_json").asc()))
        frames.append(sample.select(
            F.lit(name).alias("table_name"), rn.cast("int").alias("row_no"),
            F.col(f"`{first}`").cast("string").alias("first_value"), F.col("_row_json").alias("row_json")))
    return _union(frames)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a small report as a single CSV file with a header."""
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)
