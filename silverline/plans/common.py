"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.session import run_folder


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    Reading the written table cuts the lineage, so a lost executor costs a
    re-read of the table rather than a recomputation of its whole plan.
    """
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish(spark: SparkSession, df: DataFrame, name: str, checks=()) -> DataFrame:
    """Write a layer table, then run its error-severity tests on the written table.

    ``checks`` are functions from the table to its failing rows; any
    failing row raises :class:`CheckFailed`.
    """
    table = materialize(spark, df, name)
    for check in checks:
        require_empty(check(table), f"{name}: {getattr(check, '__name__', 'check')}")
    return table


class CheckFailed(RuntimeError):
    """A data test with error severity failed; dependent jobs must not run."""


def require_empty(failing: DataFrame, what: str) -> None:
    """Raise :class:`CheckFailed` when a check's failing-row set is non-empty."""
    row = failing.limit(1).collect()
    if row:
        raise CheckFailed(f"{what}: failing rows found, e.g. {row[0].asDict()}")
