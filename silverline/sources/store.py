"""Layer materialization: views, overwritten tables and versioned tables.

Overwriting a path that the same query reads deletes its input, so a
merged table is always written to a *new* version folder and the old one
is left in place.  Versions are numbered; a version is visible once it is
recorded in the table's commit log, which makes a retried write of the
same version idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.incremental import new_keys


def save_view(df: DataFrame, name: str) -> DataFrame:
    """Bronze materialization: a lazy temporary view."""
    df.createOrReplaceTempView(name)
    return df


def save_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table (gold: full rebuild by default)."""
    df.write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is no such path; any other error is raised."""
    try:
        return read_table(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def write_version(df: DataFrame, root: str, version: int, accept: Callable[[DataFrame], None] | None = None) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``.

    The data folder is overwritten (a retried write of the same version
    gives the same result) and only then is the version appended to the
    commit log, so readers never see a half-written version.  ``accept``
    gets the written rows first; if it raises, the version stays invisible.
    """
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    if accept is not None:
        accept(read_table(spark, path))
    spark.range(1).select(F.lit(version).cast("long").alias("version")).write.mode("append").parquet(
        f"{root.rstrip('/')}/_commits")
    return path


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Newest committed version, as one aggregate."""
    log = read_if_exists(spark, f"{root.rstrip('/')}/_commits")
    return None if log is None else log.agg(F.max("version").alias("v")).first()["v"]


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(version_path(root, v))


def read_stored(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of a table that must be there; :class:`LookupError` otherwise."""
    table = read_latest(spark, root)
    if table is None:
        raise LookupError(f"no table is stored at {root}")
    return table


def update_versioned(spark: SparkSession, root: str, change: Callable[[DataFrame | None], DataFrame],
                     accept: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Write ``change(stored table)`` as the next version; ``change`` gets None where nothing is stored yet.

    ``accept`` may refuse the new version by raising, see :func:`write_version`.
    """
    version = latest_version(spark, root)
    stored = None if version is None else read_table(spark, version_path(root, version))
    return read_table(spark, write_version(change(stored), root, (version or 0) + 1, accept))


def append_rows(spark: SparkSession, path: str, rows: DataFrame, new_by: Sequence[str] = ()) -> DataFrame:
    """Append to the table at ``path``, creating it if need be, and return the whole table.

    With ``new_by``, only rows whose key is not stored yet are added.
    Stored files are never rewritten.
    """
    stored = read_if_exists(spark, path) if new_by else None
    save_table(rows if stored is None else new_keys(rows, stored, new_by), path, mode="append")
    return read_table(spark, path)
