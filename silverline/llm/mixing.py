"""Mix sources to target weights by entropy balancing.

Every document gets a rate, its expected number of copies.  Of all rates
that give each source its target number of words, the ones closest to
taking every document once (in relative entropy, and at most ``cap``
times) have the form ``min(cap, exp(tilt * words))`` with one tilt per
source.  The tilts minimise a convex dual; Newton steps find them, with
the driver holding one number per source and Spark summing the gradient
and curvature over all documents.  A source that must shrink thus gives up
its longest documents first, and one that must grow repeats them first.

Rates become whole copies by a hash of the document, then the documents
nearest to the next or the last copy are moved until the words taken
match the target.  Reruns give the same copies.

The number of sources is the number of weights somebody chose, so one row
per source may pass through the driver; documents never do.

Defined results: a NULL text has no words and one copy at most; rows
without a source form one source, last in order; repeated rows are mixed
each; sources without words, and empty tables, take nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from silverline.llm.common import nested, words
from silverline.plans.common import materialize

#: Steps between no further and one further copy that rounding can tell apart.
STEPS = 4096
#: Tilts of sources that take everything ``cap`` times, or nothing.
FULL = 1e15


@dataclass
class Tilt:
    """The dual variable of one source, between the bounds known so far."""

    target: float
    mean: float
    value: float = 0.0
    low: float = -math.inf
    high: float = math.inf
    done: bool = False

    def step(self, taken: float, slope: float, tolerance: float) -> None:
        """A Newton step, or a bisection where that leaves the known bounds."""
        excess = taken - self.target
        if abs(excess) <= tolerance * self.target:
            self.done = True
            return
        if excess > 0:
            self.high = self.value
        else:
            self.low = self.value
        step = self.value - excess / slope if slope > 0 else math.nan
        if not self.low < step < self.high:
            if math.isinf(self.low) or math.isinf(self.high):
                step = self.value * 4 - math.copysign(1.0, excess)
            else:
                step = (self.low + self.high) / 2
        self.value = step


def weighted_targets(sizes: dict[object, int], weights: dict[object, float], total: float,
                     cap: float) -> dict[object, float]:
    """Share ``total`` words by weight; no source beyond ``cap`` times its size.

    What a source cannot take is shared among the others by weight, until
    none is above its limit.
    """
    targets: dict[object, float] = {}
    open_sources = set(sizes)
    while open_sources:
        unit = (total - sum(targets.values())) / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit >= cap * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in open_sources}
        targets |= {s: float(cap * sizes[s]) for s in full}
        open_sources -= full
    return targets


def sized(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
          keep: list[str] | None = None) -> DataFrame:
    """The input rows in ``doc`` with source, size in words, and an even deviate per document."""
    draw = F.shiftrightunsigned(F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`")), 11) / float(1 << 53)
    return nested(docs, keep, source=F.col(f"`{source}`"), size=F.size(words(F.col(f"`{text}`"))).cast("long"), draw=draw)


def source_table(spark: SparkSession, of: T.DataType, facts: dict[object, tuple], names: list[str]) -> DataFrame:
    """A small table with one row per source, to join by ``of_source``."""
    schema = T.StructType([T.StructField("of_source", of)] + [T.StructField(n, T.DoubleType()) for n in names])
    return spark.createDataFrame([(s, *map(float, values)) for s, values in facts.items()], schema)


def with_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Join a table with one row per source; the driver holds as many, so every task can too."""
    return rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def rate(cap: float) -> Column:
    return F.least(F.lit(float(cap)), F.exp(F.col("tilt") * F.col("size") / F.col("mean")))


def solve_tilts(rows: DataFrame, targets: dict[object, float], cap: float, tolerance: float = 1e-4,
                max_steps: int = 60) -> dict[object, tuple[float, float]]:
    """Tilt and mean size per source, by Newton steps on the dual.

    A rate depends on source and size alone, so the steps run over the
    counts of documents by source and size.
    """
    spark = rows.sparkSession
    counts = materialize(spark, rows.groupBy("source", "size").agg(F.count("*").alias("n")), "mixing_sizes")
    totals = counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("words"), F.sum("n").alias("docs"))
    tilts = {}
    for source, total, n in totals.collect():
        tilt = Tilt(targets.get(source, 0.0), max(total, 1) / n)
        if tilt.target >= cap * total or tilt.target <= 0:
            tilt.value, tilt.done = (FULL if tilt.target > 0 else -FULL), True
        tilts[source] = tilt
    for _ in range(max_steps):
        searching = {s: (t.value, t.mean) for s, t in tilts.items() if not t.done}
        if not searching:
            break
        at = with_source(counts, source_table(spark, rows.schema["source"].dataType, searching, ["tilt", "mean"]))
        at = at.withColumn("rate", rate(cap)).withColumn("taken", F.col("n") * F.col("size") * F.col("rate"))
        slope = F.when(F.col("rate") < cap, F.col("taken") * F.col("size") / F.col("mean")).otherwise(0.0)
        for source, taken, steepness in at.groupBy("source").agg(F.sum("taken"), F.sum(slope)).collect():
            tilts[source].step(taken, steepness, tolerance)
    return {s: (t.value, t.mean) for s, t in tilts.items()}


def rounded(rows: DataFrame, cap: int) -> DataFrame:
    """Whole ``copies`` from rates, so that each source's words come near its target.

    ``rate + draw`` rounded down is right on average.  The part cut off
    says how near a document is to one copy more (or fewer); each source
    moves the nearest ones until its target is met.
    """
    rows = rows.withColumn("reach", rate(cap) + F.col("draw"))
    rows = rows.withColumn("base", F.least(F.floor("reach"), F.lit(cap)).cast("int"))
    rows = rows.withColumn("step", F.least(F.floor((F.col("reach") - F.floor("reach")) * STEPS), F.lit(STEPS - 1)).cast("int"))
    more, fewer = F.col("base") < cap, F.col("base") > 0
    steps = rows.groupBy("source", "step").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("base")).alias("taken"),
        F.sum(F.when(more, F.col("size")).otherwise(0)).alias("more"),
        F.sum(F.when(fewer, F.col("size")).otherwise(0)).alias("fewer"))
    source = Window.partitionBy("source")
    steps = steps.select(
        "source", "step", (F.col("target") - F.sum("taken").over(source)).alias("gap"),
        F.sum("more").over(source.orderBy(F.desc("step"))).alias("more"),
        F.sum("fewer").over(source.orderBy("step")).alias("fewer"))
    choice = lambda gap, up_from, down_to: F.struct(
        F.abs(gap).alias("off"), F.lit(up_from).alias("up_from"), F.lit(down_to).alias("down_to"))
    choices = F.array(choice(F.col("gap"), STEPS, -1), choice(F.col("gap") - F.col("more"), F.col("step"), -1),
                      choice(F.col("gap") + F.col("fewer"), STEPS, F.col("step")))
    best = steps.groupBy(F.col("source").alias("of_source")).agg(F.min(F.array_min(choices)).alias("best"))
    best = materialize(rows.sparkSession, best.select("of_source", "best.up_from", "best.down_to"), "mixing_steps")
    copies = (F.col("base") + F.when(more & (F.col("step") >= F.col("up_from")), 1).otherwise(0)
              - F.when(fewer & (F.col("step") <= F.col("down_to")), 1).otherwise(0))
    return with_source(rows, best).withColumn("copies", copies)


def mix(measured: DataFrame, weigh, share: float = 1.5, cap: int = 2) -> DataFrame:
    """Copies for rows from :func:`sized`: all sources together take ``share`` times their words.

    ``weigh`` maps the list of sources to their weights.  Adds
    ``source_size``, ``target`` and ``copies``.
    """
    spark = measured.sparkSession
    rows = materialize(spark, measured, "mixing_documents")
    sizes = {s: n for s, n in rows.groupBy("source").agg(F.sum("size")).collect()}
    targets = weighted_targets(sizes, weigh(list(sizes)), share * sum(sizes.values()), cap) if sizes else {}
    tilts = solve_tilts(rows, targets, cap)
    facts = {s: (*tilts[s], targets[s], sizes[s]) for s in sizes}
    table = source_table(spark, rows.schema["source"].dataType, facts, ["tilt", "mean", "target", "source_size"])
    return rounded(with_source(rows, table), cap).withColumn("source_size", F.col("source_size").cast("long"))


def alternating_weights(sources: list) -> dict[object, float]:
    """Weights 3, 1, 2, repeating, over the sources in code point order, NULL last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: (3.0, 1.0, 2.0)[i % 3] for i, s in enumerate(ordered)}


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed collection: every document as many times as the mix takes it."""
    mixed = mix(sized(docs), alternating_weights)
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(sized(docs, keep=["doc_id"]), alternating_weights).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
