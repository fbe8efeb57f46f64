"""Near-duplicate embeddings by an exact metric range join.

Vectors on the unit sphere are assigned to the nearest of a few pivots.  A
vector can only have a neighbour within the range in another pivot's cell
if it lies close enough to the boundary: by the triangle inequality it is at
most two ranges farther from that pivot than from its own, and its distance
to the plane between the pivots is at most one range.  Such vectors visit
the other cell as guests, in one direction only, and every cell is compared
on its own, so each pair within the range is found exactly once.

Where the vectors form no groups, nearly all of them lie near every
boundary; an exact join then has to compare nearly all pairs.  They are
taken as one cell then, dealt into few large blocks: a vector is sent to as
many tasks as there are blocks, in the form in which it is stored.

Defined results: vectors that are NULL, zero, or hold NULL or non-finite
components link with nothing; equal vectors are compared once and linked
with each other; shorter vectors are padded with zeros; rows without an id
are known by a hash of their vector; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.cells import links_in_cells
from silverline.llm.components import connected_components
from silverline.plans.common import materialize

#: Vectors per pivot that are aimed at, and the most pivots that are sent to all tasks.
CELL, MOST_PIVOTS = 8000, 1000
#: Fewest vectors in a block of a cell, and how many of them are multiplied with as many as a small block holds at once.
BLOCK, SLICE = 4000, 500
#: Blocks that the whole table is dealt into while they fit a task; a vector is sent to about as many tasks.
BLOCKS = 10


def padded(lists: pa.Array, width: int, kind: str) -> np.ndarray:
    """The lists as rows of a matrix, filled up with zeros."""
    x = np.zeros((len(lists), width), kind)
    x[np.arange(width) < np.asarray(lists.value_lengths())[:, None]] = np.asarray(lists.flatten())
    return x


def unit_vectors(x: np.ndarray) -> np.ndarray:
    """Rows of unit length in double precision; a first division keeps squares in range."""
    x = x.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x


def cosine_matches(least: float, width: int, kind: str):
    """Compare in single precision, and in double precision where that could decide otherwise."""
    slack = (width + 10) * 2.0**-23

    def vectors(payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(payloads.buffers()[2], kind, len(payloads) * width).reshape(-1, width)
        rough = np.empty(raw.shape, np.float32)
        for at in range(0, len(raw), BLOCK):
            rough[at:at + BLOCK] = unit_vectors(raw[at:at + BLOCK])
        return raw, rough

    def matches(one: pa.Array, two: pa.Array | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        (a, near_a), (b, near_b) = (first := vectors(one)), first if two is None else vectors(two)
        for at in range(0, len(a), SLICE):
            for to in range(at if two is None else 0, len(b), BLOCK):
                cosines = near_a[at:at + SLICE] @ near_b[to:to + BLOCK].T
                i, j = np.nonzero(cosines >= least - slack)
                found = cosines[i, j] >= least + slack
                i, j = i + at, j + to
                open_ = np.flatnonzero(~found)
                for some in np.split(open_, range(BLOCK, len(open_), BLOCK)):
                    found[some] = np.einsum("ij,ij->i", unit_vectors(a[i[some]]), unit_vectors(b[j[some]])) >= least
                if two is None:
                    found &= i < j
                if found.any():
                    yield i[found], j[found]

    return matches


def visits(x: np.ndarray, pivots: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each unit vector, and the later ones whose cells may hold a neighbour."""
    reach = np.sqrt(2 - 2 * least) + 1e-9
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-30))
    near = x @ pivots.T
    own = near.argmax(axis=1)
    nearest = near[np.arange(len(x)), own][:, None]
    apart = np.sqrt(np.maximum(2 - 2 * near, 0))
    return own, (nearest - near <= reach * between[own]) & (
        apart <= np.sqrt(np.maximum(2 - 2 * nearest, 0)) + 2 * reach) & (np.arange(len(pivots)) > own[:, None])


def useful_pivots(drawn: np.ndarray, least: float) -> np.ndarray:
    """Half of the drawn vectors, or one if the others would visit so many cells that comparing all pairs sends fewer copies."""
    pivots, others = np.split(drawn, [-(-len(drawn) // 2)])
    return pivots[:1] if visits(others, pivots, least)[1].sum() >= BLOCKS * max(1, len(others)) else pivots


def in_cells(vectors: DataFrame, pivots: np.ndarray, least: float, kind: str) -> DataFrame:
    """Each vector, as it is stored, in its own cell, and as a guest in later cells that may hold a neighbour."""
    width = pivots.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                raw = padded(part.column(2), width, kind)
                own, visit = visits(unit_vectors(raw), pivots, least)
                rows, cells = np.nonzero(visit)
                rows, cells, guest = np.append(np.arange(len(raw)), rows), np.append(own, cells), np.repeat([False, True], [len(raw), len(rows)])
                stored = pa.array([v.tobytes() for v in raw], pa.binary())
                for a in range(0, len(rows), 20000):
                    some = pa.array(rows[a:a + 20000])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(cells[a:a + 20000]), part.column(0).take(some), part.column(1).take(some),
                        pa.array(guest[a:a + 20000]), stored.take(some)], names=["cell", "id", "weight", "guest", "payload"])

    return vectors.select("id", "copies", "vector").mapInArrow(
        run, "cell long, id long, weight long, guest boolean, payload binary")


def vector_links(rows: DataFrame, key: str, vector: str, least: float = 0.9) -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` of every row, by cosine of at least ``least``."""
    spark = rows.sparkSession
    values = F.col(f"`{vector}`")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    fit = values.isNotNull() & ~F.exists(values, bad) & F.exists(values, lambda x: x != 0)
    own = F.coalesce(F.col(f"`{key}`").cast("long"), F.xxhash64(values))
    rows = rows.select(F.col(f"`{key}`").alias("key"), own.alias("own"), F.when(F.coalesce(fit, F.lit(False)), values).alias("vector"))
    classes = materialize(spark, rows.where("vector is not null").groupBy("vector").agg(
        F.min("own").alias("id"), F.count("*").alias("copies")), "distinct_vectors")
    n, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    found = classes.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("label")).limit(0)
    if n:
        kind = "float32" if dict(classes.dtypes)["vector"] == "array<float>" else "float64"
        drawn = classes.orderBy(F.xxhash64("id"), "id").limit(2 * min(MOST_PIVOTS, -(-n // CELL))).select("vector").toArrow()
        pivots = useful_pivots(unit_vectors(padded(drawn.column("vector").combine_chunks(), width, kind)), least)
        found = materialize(spark, links_in_cells(
            in_cells(classes, pivots, least, kind), cosine_matches(least, width, kind), max(BLOCK, -(-n // BLOCKS)), few_cells=True), "vector_links")
    links = found.groupBy(F.col("id").alias("of_id")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    classes = classes.join(links, F.col("id") == F.col("of_id"), "left").join(components, "id", "left").select(
        F.col("vector").alias("of_vector"), F.coalesce("component", "id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    joined = rows.join(classes, F.col("vector") == F.col("of_vector"), "left")
    return joined.select("key", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "own").alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding; the smallest id of a component is kept."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    found = vector_links(vectors, "vec_id", "embedding")
    return found.select(F.col("key").alias("vec_id"), "n_links", "component_id", (F.col("key") == F.col("component_id")).alias("kept"))
