"""Places in a sorted table, without sending its rows through one task.

Rows are dealt by ranges of their keys, sorted within each task and
written.  Spark's increasing ids then hold the task's number and the row's
place in it, so a table of one row per task is all that is needed to turn
them into places within the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.plans.common import materialize

#: Low bits of an increasing id: the row's place within its task.
ROW_BITS = 33


def stored_in_order(rows: DataFrame, name: str, *keys: Column | str) -> DataFrame:
    """The rows, written in the order of ``keys`` (as they come without any), with ascending ids ``mark``."""
    if keys:
        rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return marked(rows, name)


def marked(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written as they come, with ascending ids ``mark``."""
    return materialize(rows.sparkSession, rows.withColumn("mark", F.monotonically_increasing_id()), name)


def with_earlier(stored: DataFrame, value: Column) -> DataFrame:
    """Add ``earlier``: the sum of ``value`` over the rows that earlier tasks wrote."""
    task = F.shiftright("mark", ROW_BITS)
    sums = stored.groupBy(task.alias("of_task")).agg(F.sum(value).alias("sum"))
    sums = sums.select("of_task", (F.sum("sum").over(Window.orderBy("of_task")) - F.col("sum")).alias("earlier"))
    # One row per writing task, whatever the size of the table.
    return stored.join(F.broadcast(sums), task == F.col("of_task")).drop("of_task")


def with_place(stored: DataFrame, name: str = "place") -> DataFrame:
    """Number the stored rows from 0 in their order."""
    place = F.col("earlier") + F.col("mark").bitwiseAND((1 << ROW_BITS) - 1)
    return with_earlier(stored, F.lit(1)).withColumn(name, place).drop("earlier", "mark")
