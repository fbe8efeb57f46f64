"""File-stream loads of raw tables, read back by the ordinary full loads.

A load follows newly landed Parquet files.  Of every micro-batch it keeps
the newest raw row per key and writes those rows, and nothing else, to a
folder of their own:

* The folder is named by the stream's own id and the number of the
  micro-batch, so a retried micro-batch replaces what its first attempt
  wrote, and a stream with a new checkpoint adds to the table.
* Rows stay raw: guests, bad values and unreadable payloads are kept, and
  the full load over the table decides what becomes of them.  It picks the
  newest row per key over all micro-batches, so arrival order cannot matter.
* :func:`compact` rewrites a table that has gathered many small folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverline.functions import json_text_members
from silverline.operators.dedupe import latest_per_key
from silverline.sources.store import read_table

STREAM, BATCH = "stream_id", "batch_id"


def newest_users(raw: DataFrame) -> DataFrame:
    """The newest raw row per directory ID; rows without an ID can never become staff and go."""
    keyed = raw.withColumn("_key", F.trim("id")).where(F.col("_key").isNotNull())
    return latest_per_key(keyed, ["_key"], [F.col("_airbyte_extracted_at").desc_nulls_last(),
                                            F.col("_airbyte_raw_id").desc_nulls_last()]).drop("_key")


def newest_tickets(raw: DataFrame) -> DataFrame:
    """The newest raw row per ticket; payloads without a readable ID are kept by their record ID."""
    keyed = raw.select("*", json_text_members("_airbyte_data", ["id"])).withColumn(
        "_no_id", F.when(F.col("id").isNull(), F.col("_airbyte_ab_id")))
    return latest_per_key(keyed, ["id", "_no_id"], [F.col("_airbyte_emitted_at").desc_nulls_last(),
                                                    F.col("_airbyte_ab_id").desc_nulls_last()]).drop("id", "_no_id")


def write_batch(rows: DataFrame, target: str, stream: str, batch: int) -> None:
    """Write one micro-batch, replacing an earlier attempt at it."""
    rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{STREAM}={stream}/{BATCH}={batch}")


def streamed_rows(spark: SparkSession, target: str) -> DataFrame:
    """The raw rows of all micro-batches, for the full loads."""
    return read_table(spark, target).drop(STREAM, BATCH)


def compact(spark: SparkSession, target: str, newest: Callable[[DataFrame], DataFrame], into: str) -> None:
    """Write the newest rows of the table at ``target`` to the new folder ``into``.

    Stop the stream first and restart it on ``into`` with its old checkpoint.
    """
    write_batch(newest(streamed_rows(spark, target)), into, "compacted", 0)


def stream_newest(spark: SparkSession, landing: str, target: str, checkpoint: str, raw_schema,
                  newest: Callable[[DataFrame], DataFrame], max_files: int | None = None,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start a load from ``landing`` into ``target``.

    It ends once all landed files are read, or polls every ``processing_time``.
    """
    reader = spark.readStream.schema(raw_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Spark names every stream in its checkpoint; restarts keep the name.
        stream = spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]
        write_batch(newest(batch), target, stream, batch_id)

    writer = reader.parquet(landing).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()
