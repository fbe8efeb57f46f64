"""Compare the rows of every cell with each other, in blocks.

A cell is a set of rows that may be similar; it can hold any share of the
table.  Its rows are dealt into blocks of bounded size and each pair of
blocks becomes one task, so no task ever holds a whole cell.  Guests of a
cell are compared with its residents but not among themselves, which lets
neighbouring cells exchange boundary rows without counting a pair twice.

Tasks return a row per compared row, not per pair: the number of matches
and the smallest id that the row is connected to within the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Yields index pairs of matching payloads; the second array is None to compare the first with itself.
Matcher = Callable[[pa.Array, pa.Array | None], Iterator[tuple[np.ndarray, np.ndarray]]]
BLOCK_ROWS, BLOCK_BYTES = 1000, 16_000_000


def in_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows with equal first ``keys`` columns, across batches."""
    pending: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)])
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(key)]):
            now = key[start].tobytes()
            if pending and now != last:
                yield pa.Table.from_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            last = now
    if pending:
        yield pa.Table.from_batches(pending)


def connect(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Spread the smallest label along the links until nothing changes."""
    while len(a):
        least = np.minimum(labels[a], labels[b])
        open_ = (labels[a] != least) | (labels[b] != least)
        if not open_.any():
            return
        np.minimum.at(labels, a, least)
        np.minimum.at(labels, b, least)


def links_in_cells(rows: DataFrame, matcher: Matcher, block_rows: int | None = None, few_cells: bool = False) -> DataFrame:
    """Matches within cells: ``id``, ``links`` (weights of its matches) and ``label`` (smallest connected id).

    ``rows`` has long ``cell``, ``id`` and ``weight``, boolean ``guest``
    and binary ``payload``.  An id may come several times; add its links.
    A row is sent to every task of its block, so larger blocks shuffle less.
    With ``few_cells`` their sizes go to every task, and rows aren't shuffled to learn them.
    """
    residents = F.when(~F.col("guest"), 1)
    sizes = rows.groupBy(F.col("cell").alias("of_cell")).agg(
        F.count(residents).alias("residents"), F.count(F.when(F.col("guest"), 1)).alias("guests"),
        F.sum(F.octet_length("payload")).alias("bytes")).where("residents > 0 and residents + guests > 1")
    each = F.greatest(F.lit(1), F.least(F.lit(block_rows or BLOCK_ROWS), F.floor(
        F.lit(BLOCK_BYTES) * (F.col("residents") + F.col("guests")) / F.greatest("bytes", F.lit(1)))))
    sizes = sizes.select("of_cell", F.ceil(F.col("residents") / each).cast("int").alias("own"),
                         F.ceil(F.col("guests") / each).cast("int").alias("more"))
    rows = rows.join(F.broadcast(sizes) if few_cells else sizes, F.col("cell") == F.col("of_cell"))
    dealt = lambda parts: F.pmod(F.xxhash64("id"), F.greatest(parts, F.lit(1))).cast("int")
    rows = rows.withColumn("block", F.when(F.col("guest"), F.col("own") + dealt(F.col("more"))).otherwise(dealt(F.col("own"))))
    task = lambda a, b, second: F.struct(a.alias("a"), b.alias("b"), F.lit(second).alias("second"))
    span = lambda start, end: F.when(end >= start, F.sequence(start, end)).otherwise(F.array().cast("array<int>"))
    as_first = F.when(~F.col("guest"), F.transform(
        span(F.col("block"), F.col("own") + F.col("more") - 1), lambda b: task(F.col("block"), b, False)))
    as_second = F.transform(span(F.lit(0), F.least(F.col("block"), F.col("own")) - 1), lambda a: task(a, F.col("block"), True))
    rows = rows.select("cell", "id", "weight", "payload", F.explode(F.when(
        F.col("guest"), as_second).otherwise(F.concat(as_first, as_second))).alias("task"))
    rows = rows.select("cell", "task.a", "task.b", "task.second", "id", "weight", "payload")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        for group in in_groups(batches, 3):
            second, ids, weights = (group.column(i).to_numpy() for i in (3, 4, 5))
            one, two = np.flatnonzero(~second), np.flatnonzero(second)
            within = group.column(1)[0] == group.column(2)[0]
            if len(ids) > 1 and (within or len(one) and len(two)):
                payloads = group.column(6).combine_chunks()
                links = np.zeros(len(ids), np.int64)
                by_id = np.argsort(ids, kind="stable")
                # The place of each row's smallest connected id among the sorted ids.
                least = np.argsort(by_id, kind="stable")
                right = one if within else two
                for i, j in matcher(payloads.take(pa.array(one)), None if within else payloads.take(pa.array(two))):
                    a, b = one[i], right[j]
                    links += np.bincount(a, weights[b], len(ids)).astype(np.int64) + np.bincount(b, weights[a], len(ids)).astype(np.int64)
                    merged = np.arange(len(ids))
                    connect(merged, least[a], least[b])
                    least = merged[least]  # rows joined by earlier matches move together
                found = links > 0
                if found.any():
                    done.append((ids[found], links[found], ids[by_id[least[found]]]))
            if sum(len(x[0]) for x in done[-1:]) > 5000 or len(done) > 500:
                yield joined(done)
                done = []
        if done:
            yield joined(done)

    placed = rows.repartition("cell", "a", "b").sortWithinPartitions("cell", "a", "b")
    return placed.mapInArrow(compare, "id long, links long, label long")


def joined(parts: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], names=["id", "links", "label"])
