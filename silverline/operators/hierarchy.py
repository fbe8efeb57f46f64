"""Trees given as one parent per row, over any number of levels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reporting_lines(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id``, ``level``, ``top``, ``in_loop`` and ``below`` for rows of ``id`` and ``parent``.

    ``level`` counts the rows above, ``top`` is the last of them (the row's
    own ID at level 0) and ``below`` counts the rows underneath.  Parents may
    form a loop: level and top are then NULL for its rows and all that lead
    into it, and each row of the loop has all others underneath.

    Every row points to one further up.  In each round it takes over the
    pointer found there and hands down its count, which doubles the distance,
    so a chain of a thousand levels takes ten rounds and no list of ancestors
    is ever built.  ``store`` writes a table and reads it back.
    """
    top = F.col("parent").isNull()
    lines = store(links.select(
        "id", F.coalesce("parent", "id").alias("far"), F.when(top, 0).otherwise(1).cast("long").alias("steps"),
        F.col("id").alias("least"), F.lit(1).cast("long").alias("below")))
    reach, before = 1, None
    while True:
        going = lines.where(F.col("steps") == reach)
        count = going.count()
        # Rows under a top get there sooner or later; once none did, the rest are caught in loops.
        if count == 0 or (count == before and reach >= count):
            break
        further = lines.select(F.col("id").alias("far"), F.col("far").alias("_far"), F.col("steps").alias("_steps"),
                               F.col("least").alias("_least"))
        moved = going.join(further, "far").select(
            "id", F.col("_far").alias("far"), (F.col("steps") + F.col("_steps")).alias("steps"),
            F.least("least", "_least").alias("least"), "below")
        handed_up = going.groupBy(F.col("far").alias("id")).agg(F.sum("below").alias("_more"))
        lines = store(moved.unionByName(lines.where(F.col("steps") < reach)).join(handed_up, "id", "left").select(
            "id", "far", "steps", "least", (F.col("below") + F.coalesce("_more", F.lit(0))).alias("below")))
        reach, before = 2 * reach, count
    # By now every caught row points into its loop, and a loop's rows share their least ID.
    on_loop = going.select(F.col("far").alias("id")).distinct().join(lines, "id").select(F.col("id").alias("far"), F.col("least").alias("loop"))
    sizes = going.select("far").join(on_loop, "far").groupBy("loop").agg(F.count("*").alias("members"))
    loops = on_loop.join(sizes, "loop").select(F.col("far").alias("id"), "members")
    ends = F.col("steps") < reach
    return lines.join(loops, "id", "left").select(
        "id", F.when(ends, F.col("steps")).cast("int").alias("level"), F.when(ends, F.col("far")).alias("top"),
        F.col("members").isNotNull().alias("in_loop"), (F.coalesce("members", "below") - 1).alias("below"))
