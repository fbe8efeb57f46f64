"""Groups of rows that are connected through shared values, over any number of steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(memberships: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``member`` and ``group``, the smallest member that it is connected to.

    ``memberships`` has a ``member`` and a ``value`` (NULL connects nothing);
    members with a value in common belong together.  In each round every
    value takes the smallest group of its members, every member the smallest
    of its values, and then that group's own, which halves the distance left.
    No list of a value's members is ever built, and a value that most members
    share is reduced before it is shuffled.  ``store`` writes a table and
    reads it back.
    """
    links = store(memberships.where("value is not null").distinct())
    groups = store(memberships.select("member", F.col("member").alias("group")).distinct())
    while True:
        of_value = links.join(groups, "member").groupBy("value").agg(F.min("group").alias("near"))
        near = links.join(of_value, "value").groupBy("member").agg(F.min("near").alias("near"))
        nearer = groups.join(near, "member", "left").select("member", "group", F.least("group", "near").alias("near"))
        leaders = groups.select(F.col("member").alias("near"), F.col("group").alias("further"))
        moved = store(nearer.join(leaders, "near").select("member", F.col("group").alias("before"), F.least("near", "further").alias("group")))
        groups = moved.select("member", "group")
        if moved.where("group != before").isEmpty():
            return groups
