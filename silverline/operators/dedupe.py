"""Keep the newest row per key.

``row_number() == 1`` over a key window is planned by Spark with a
``WindowGroupLimit`` on both sides of the shuffle: each map task keeps only
its newest row per key before shuffling, so a key that holds a third of
all rows is collapsed locally rather than sent whole to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (give descending sorts for "newest").

    ``order`` must end with a tiebreak that makes the winner unique.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    w = Window.partitionBy(*key_cols).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
