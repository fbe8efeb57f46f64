"""Compare stored tables with full loads by content, down to the columns that differ.

Both sides are first matched by key with a checksum of each row.  Only records
whose checksums differ are then joined with all their columns, so two large
tables that are nearly equal shuffle little more than their keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.plans import staff, tickets
from silverline.plans.common import materialize

#: Columns that tell when or under which ID a row was stored, not what it says.
LOAD_COLUMNS = ("staff_id", "manager_staff_id", "_loaded_at", "_updated_at", "_silver_loaded_at")


def digests(rows: DataFrame, key: str, columns: Sequence[str], side: str) -> DataFrame:
    """The key and a checksum of each row; NULL and text are told apart."""
    return rows.select(key, F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())]).alias(side))


def differences(name: str, stored: DataFrame, expected: DataFrame, key: str, ignore: Sequence[str] = LOAD_COLUMNS) -> DataFrame:
    """One row per record that is missing, extra or different in the stored table, with the columns that differ.

    Both tables are written ones, and ``key`` is unique in each.
    """
    columns = sorted(c for c in expected.columns if c != key and c not in ignore)
    sums = digests(stored, key, columns, "a").join(digests(expected, key, columns, "b"), key, "full")
    suspect = materialize(stored.sparkSession, sums.where(~F.col("a").eqNullSafe(F.col("b"))).select(
        key, F.when(F.col("a").isNull(), "missing").when(F.col("b").isNull(), "extra").otherwise("different").alias("problem")), "differing_records")
    both = suspect.where("problem = 'different'").select(key)
    side = lambda rows, alias: rows.join(both, key, "left_semi").select(key, F.struct(*columns).alias(alias))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in columns]))
    found = side(stored, "a").join(side(expected, "b"), key).select(key, F.lit("different").alias("problem"), differing.alias("differing_columns"))
    alone = suspect.where("problem != 'different'").withColumn("differing_columns", F.array().cast("array<string>"))
    return found.unionByName(alone).select(
        F.lit(name).alias("table_name"), F.col(key).cast("string").alias("record_key"), "problem", "differing_columns")


def reconcile_stored_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences of the incrementally loaded tickets and staff from a full load, written as a report."""
    found = differences("silver_tickets", tickets.silver_tickets_incremental_job(spark, data_dir),
                        tickets.silver_tickets_job(spark, data_dir), "ticket_id")
    people = differences("staff_golden_record", staff.staff_incremental(spark, data_dir),
                         materialize(spark, staff.staff_full_load(spark, data_dir), "silver_staff"), "ms_graph_id")
    return materialize(spark, found.unionByName(people), "stored_table_differences")
