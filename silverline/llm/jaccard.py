"""Near-duplicate texts by a chosen-path join of their word shingles.

Texts are sets of five-word shingles; two texts are linked if the sets have
a Jaccard similarity of 0.8 or more.

1. Equal texts become one node, however many copies there are.
2. Chosen paths: in every run, each set follows a path of shingles sampled
   by shared random orders, so similar sets tend to take the same path.  A
   bucket of sets with one path is split by the next shingle while it is
   too large; small buckets are compared in full by sketches of the sets.
   Runs repeat until a pair at the threshold has met with the wanted
   probability.  A bucket still large at the path's end holds sets that are
   alike in every sampled shingle and is passed on as a whole.
3. Candidates connected in this way form clusters.  Each cluster is compared
   exactly, all pairs, in blocks of bounded size.

Every document is returned with its class (the smallest document id that
links lead to) and its number of links.

Defined results: texts without words link with nothing; texts of one to
four words are one shingle; rows without an id are known by a hash of their
text; rows that repeat an id are one document; an empty table gives an
empty table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.cells import connect, in_groups, links_in_cells
from silverline.llm.common import small_side
from silverline.llm.components import connected_components
from silverline.llm.textarrays import ODD, Words, mixed, text_chunks
from silverline.plans.common import materialize

SHINGLE, SIMILAR = 5, 0.8
#: Path steps, and the bucket size from which a further step splits.
DEPTH, BUCKET = 2, 400
RECALL = 0.99
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILAR**DEPTH))
#: Sketch values per set, and the share of equal ones (four deviations below the threshold) that makes a candidate.
SKETCH, ALIKE = 64, 0.6
_random = np.random.default_rng(20).integers(1, 2**63, RUNS * DEPTH + SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a chunk, and where each text's shingles start."""
    words = Words(data, bounds)
    hashes = np.concatenate([words.word_hashes(), np.zeros(SHINGLE, np.uint64)])
    last = words.first[1:][words.text]  # end of the text that owns each word
    at, total = np.arange(len(last)), np.zeros(len(last), np.uint64)
    for k in range(SHINGLE):
        total = mixed(total + np.where(at + k < last, hashes[k:len(last) + k], np.uint64(0)) + np.uint64(k))
    whole = (at + SHINGLE <= last) | (at == words.first[:-1][words.text])
    return total[whole], np.append(0, np.cumsum(np.bincount(words.text[whole], minlength=len(bounds) - 1)))


def signatures(docs: DataFrame) -> DataFrame:
    """``key``, ``path`` (sampled shingles of all runs) and ``sketch`` of texts with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_chunks(batch.column(2)):
                sets, first = shingles(data, bounds)
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                least = np.column_stack([np.minimum.reduceat(sets * r, first[full]) for r in _random])
                path = np.ascontiguousarray(least[:, :RUNS * DEPTH]).view(np.int64)
                sketch = (least[:, RUNS * DEPTH:] * ODD >> np.uint64(56)).astype(np.uint8)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * path.shape[1]), pa.array(path.ravel()))
                keys = [batch.column(i)[rows].take(pa.array(full)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, lists, pa.array([s.tobytes() for s in sketch], pa.binary())],
                                                 names=["key", "body", "path", "sketch"])

    return docs.select("key", "body", "text").mapInArrow(run, "key long, body string, path array<long>, sketch binary")


def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect the sets of each bucket whose sketches agree."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for group in in_groups(batches, 1):
        ids = group.column(1).to_numpy()
        if len(ids) > 1:
            sketches = np.frombuffer(b"".join(group.column(2).to_pylist()), np.uint8).reshape(len(ids), SKETCH)
            labels, pairs = ids.copy(), []
            for d in range(1, len(ids)):
                a = np.flatnonzero((sketches[d:] == sketches[:-d]).mean(axis=1) >= ALIKE)
                pairs.append((a, a + d))
            connect(labels, *(np.concatenate(x) for x in zip(*pairs)))
            changed = labels != ids
            found.append((ids[changed], labels[changed]))
        if len(found) > 1000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])


def candidates(sets: DataFrame) -> DataFrame:
    """Edges (a, b) that connect similar sets, by chosen paths."""
    spark = sets.sparkSession
    runs = F.transform(F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda r: F.slice("path", r * DEPTH + 1, DEPTH))
    rows = sets.select("id", "sketch", F.posexplode(runs).alias("run", "path"))
    rows = rows.select("id", "sketch", "path", F.xxhash64("run", F.get("path", F.lit(0))).alias("bucket"))
    edges = []
    for step in range(1, DEPTH + 1):
        sizes = rows.groupBy(F.col("bucket").alias("of_bucket")).agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1")
        rows = materialize(spark, rows.join(sizes, F.col("bucket") == F.col("of_bucket")).drop("of_bucket"), "chosen_paths")
        small = rows.where(F.col("n") <= BUCKET).select("bucket", "id", "sketch")
        edges.append(small.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(alike, "a long, b long"))
        rows = rows.where(F.col("n") > BUCKET)
        if step < DEPTH:
            rows = rows.select("id", "sketch", "path", F.xxhash64("bucket", F.get("path", F.lit(step))).alias("bucket"))
    edges.append(rows.select(F.col("id").alias("a"), F.col("least").alias("b")))
    out = edges[0]
    for more in edges[1:]:
        out = out.unionByName(more)
    return out


def jaccard_matches(one: pa.Array, two: pa.Array | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sets (sorted 64-bit hashes) with a similarity of at least 0.8.

    Common members are counted by multiplying membership matrices, a few
    thousand shared shingles at a time.
    """
    sets = [np.frombuffer(s, np.uint64) for payloads in (one, two) if payloads is not None for s in payloads.to_pylist()]
    sizes = np.array([len(s) for s in sets])
    owner, members = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(members, kind="stable")
    owner, members = owner[order], members[order]
    new = np.append(True, members[1:] != members[:-1])
    shared = ~(new & np.append(new[1:], True))
    owner, column = owner[shared], np.cumsum(new[shared]) - 1
    common = np.zeros((len(one), len(two) if two is not None else len(one)), np.float32)
    width = max(64, min(4096, 8_000_000 // len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[owner[a:b], column[a:b] - start] = 1
        common += matrix[:len(one)] @ (matrix[len(one):] if two is not None else matrix).T
    right = sizes[len(one):] if two is not None else sizes
    # common / (a + b - common) >= 4 / 5
    match = 9 * common >= 4 * (sizes[:len(one), None] + right)
    yield np.nonzero(match if two is not None else np.triu(match, 1))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``cell``, ``id``, ``weight``, ``guest`` and the sorted shingle hashes of texts as ``payload``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_chunks(batch.column(3)):
                sets, first = shingles(data, bounds)
                payload = pa.array([np.unique(sets[a:b]).tobytes() for a, b in zip(first, first[1:])], pa.binary())
                keys = [batch.column(i)[rows] for i in range(3)]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(np.zeros(len(payload), bool)), payload],
                                                 names=["cell", "id", "weight", "guest", "payload"])

    return docs.select("cell", "id", "weight", "text").mapInArrow(
        run, "cell long, id long, weight long, guest boolean, payload binary")


def row_key(key: Column, text: Column) -> Column:
    return F.coalesce(key.cast("long"), F.xxhash64(text))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``class_id`` and ``n_links`` of every row."""
    spark = docs.sparkSession
    body = F.col(f"`{text}`")
    rows = docs.select(row_key(F.col(f"`{key}`"), body).alias("key"), F.md5(body.cast("binary")).alias("body"), body.alias("text"))
    signed = materialize(spark, signatures(rows), "text_signatures")
    least = signed.groupBy("body").agg(F.min("key").alias("id"), F.count("*").alias("copies"))
    nodes = materialize(spark, least, "equal_texts")
    first = signed.join(nodes.select(F.col("body").alias("of_body"), "id", "copies"), F.col("body") == F.col("of_body")).drop("of_body")
    sets = first.where(F.col("key") == F.col("id")).dropDuplicates(["id"])
    clusters = connected_components(candidates(sets.select("id", "path", "sketch")))
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("id"), "component").distinct())
    members = materialize(spark, clusters.join(nodes, "id").select(
        F.col("component").alias("cell"), "id", F.col("copies").alias("weight"), F.col("body").alias("of_body")), "candidate_clusters")
    texts = rows.join(small_side(members), (F.col("key") == F.col("id")) & (F.col("body") == F.col("of_body"))).select("cell", "id", "weight", "text")
    found = materialize(spark, links_in_cells(shingle_sets(texts), jaccard_matches), "near_duplicate_links")
    links = found.groupBy(F.col("id").alias("of_id")).agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    nodes = nodes.join(links, F.col("id") == F.col("of_id"), "left").drop("of_id").join(classes, "id", "left").select(
        F.col("body").alias("of_body"), F.coalesce("component", "id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    listed = signed.select("key", "body").join(nodes, F.col("body") == F.col("of_body")).select("key", "class_id", "n_links")
    return materialize(spark, listed, "near_duplicates")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, with its own columns; texts without words stay."""
    surplus = near_duplicates(docs, key, text).where("key != class_id").select(F.col("key").alias("of_key")).distinct()
    surplus = materialize(docs.sparkSession, surplus, "surplus_documents")
    return docs.join(small_side(surplus), row_key(docs[key], docs[text]) == surplus["of_key"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document; the smallest id of a class is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = near_duplicates(docs).groupBy("key").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    key = row_key(F.col("doc_id"), F.col("text"))
    rows = docs.select("doc_id", key.alias("own")).join(found, F.col("own") == F.col("key"), "left")
    class_id = F.coalesce("class_id", "own")
    return rows.select("doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                       (F.col("own") == class_id).alias("kept"))
