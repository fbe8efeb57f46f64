"""Stored tables that are merged part by part.

The rows of a keyed table are dealt into parts by a hash of their key.  A
merge reads and writes only the parts that hold a key of its batch; the files
of all other parts stay as they are.

No stored file is changed or removed.  A merge writes its parts to a new
folder and then adds one file to the table's log, which names the folder that
each part is now read from.  Readers see a merge whole or not at all, and a
merge that failed can simply be run again.  A merge can carry a name; if the
log has that name, the merge is done and running it again changes nothing.

One merge at a time may write to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.sources.store import read_if_exists

PART, NEW = "key_part", "_in_batch"
LOG = "number long, load string, part int, folder string, parts int, fields string"

#: New content of the touched parts from what they hold (None for a new table) and the batch.
Change = Callable[[DataFrame | None, DataFrame], DataFrame]


class KeyedTable:
    """The table at ``root``, merged on ``keys``.

    ``parts`` counts only when the table is created: choose it so that a part
    holds some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], parts: int = 16):
        self.spark, self.root, self.keys, self.parts = spark, root.rstrip("/"), list(keys), parts
        self._entries: list | None = None

    def log(self) -> list:
        """One row per merge and part that it wrote, oldest first."""
        if self._entries is None:
            stored = read_if_exists(self.spark, f"{self.root}/log")
            self._entries = [] if stored is None else sorted(stored.collect(), key=lambda e: (e["number"], e["part"]))
            self.parts = self._entries[0]["parts"] if self._entries else self.parts
        return self._entries

    def loads(self) -> list[str]:
        """Names of the merges done, oldest first."""
        return list(dict.fromkeys(entry["load"] for entry in self.log() if entry["load"] is not None))

    def has(self, load: str) -> bool:
        """Whether the merge of this name is done."""
        return load in self.loads()

    def number_of(self, load: str) -> float:
        return next((entry["number"] for entry in self.log() if entry["load"] == load), float("inf"))

    def part_of(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def read(self, only: Sequence[int] | None = None, before: str | None = None) -> DataFrame | None:
        """The table, or the given parts of it; None where nothing was ever merged.

        ``before`` names a merge and gives the table as it was then, or as it is if that merge is yet to come.
        """
        entries = [e for e in self.log() if before is None or e["number"] < self.number_of(before)]
        if not entries:
            return None
        schema = T.StructType.fromJson(json.loads(entries[-1]["fields"]))
        current = {e["part"]: e["folder"] for e in entries if e["part"] >= 0}
        paths = [f"{self.root}/rows/folder={folder}/{PART}={part}" for part, folder in sorted(current.items())
                 if only is None or part in only]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/rows").parquet(*paths).drop("folder", PART)

    def merge(self, batch: DataFrame, change: Change | None = None, load: str | None = None) -> DataFrame:
        """Change the parts that hold keys of the batch, and return the whole table.

        By default batch rows replace stored rows of the same key.  The batch
        is read twice, but for the first merge; pass a stored one.
        """
        if load is not None and self.has(load):
            return self.read()
        stored = None
        if self.log():
            # No more numbers than parts reach the driver.
            touched = [0] if self.parts == 1 else sorted(row[0] for row in batch.select(self.part_of()).distinct().collect())
            stored = self.read(touched)
        if change is None and stored is not None:
            rows = self.replaced(stored, batch)
        else:
            rows = (batch if change is None else change(stored, batch)).withColumn(PART, self.part_of()).repartition(PART)
        folder = uuid.uuid4().hex
        path = f"{self.root}/rows/folder={folder}"
        rows.write.partitionBy(PART).parquet(path)
        if stored is None:
            touched = [row[0] for row in self.spark.read.schema(rows.schema).parquet(path).select(PART).distinct().collect()]
        self.record(rows.drop(PART), folder, touched or [-1], load)
        return self.read()

    def replaced(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        """Stored rows whose key is not in the batch, and the batch, by part.  Rows cross the network once, for the merge and its parts."""
        rows = stored.select(*batch.columns).withColumn(NEW, F.lit(0)).unionByName(batch.withColumn(NEW, F.lit(1)))
        rows = rows.withColumn(PART, self.part_of()).repartition(PART)
        of_key = Window.partitionBy(PART, *self.keys).orderBy(F.col(NEW).desc())
        unknown = reduce(Column.__or__, [F.col(key).isNull() for key in self.keys])
        return rows.withColumn("_rank", F.rank().over(of_key)).where((F.col("_rank") == 1) | unknown).drop("_rank", NEW)

    def record(self, rows: DataFrame, folder: str, parts: Sequence[int], load: str | None) -> None:
        """Add a written folder to the log, which makes it visible."""
        entries = self.log()
        number = entries[-1]["number"] + 1 if entries else 1
        fields = json.dumps(T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema]).jsonValue())
        added = [(number, load, part, folder, self.parts, fields) for part in parts]
        self.spark.createDataFrame(added, LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self._entries = None


class VersionTable(KeyedTable):
    """A table to which loads only add rows; ``newest`` picks the row of each key that readers see.

    Rows of earlier loads aren't written again, so what a load writes doesn't
    grow with the table.  A load can carry a name, as merges can.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], newest: Callable[[DataFrame], DataFrame]):
        super().__init__(spark, root, keys, 1)
        self.newest = newest

    def rows(self, load: str | None = None, before: str | None = None) -> DataFrame | None:
        """All rows that were added, or those of one load or of the loads before one; None where there was no such load."""
        entries = [e for e in self.log() if load in (None, e["load"]) and (before is None or e["number"] < self.number_of(before))]
        if not entries:
            return None
        paths = [f"{self.root}/rows/folder={folder}" for folder in dict.fromkeys(e["folder"] for e in entries)]
        schema = T.StructType.fromJson(json.loads(entries[-1]["fields"]))
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/rows").parquet(*paths).drop("folder", PART)

    def read(self, only: Sequence[int] | None = None, before: str | None = None) -> DataFrame | None:
        rows = self.rows(before=before)
        return None if rows is None else self.newest(rows)

    def add(self, rows: DataFrame, load: str | None = None) -> DataFrame:
        """Add rows, unless the load of this name is done; returns the rows of that load, or all without a name."""
        if load is None or not self.has(load):
            folder = uuid.uuid4().hex
            rows.write.parquet(f"{self.root}/rows/folder={folder}")
            self.record(rows, folder, [0], load)
        return self.rows(load)
