"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only "toxic" labels are believed; every other text is unlabelled and may be
toxic too.  Non-negative positive-unlabelled learning estimates the risk on
harmless texts as the risk on unlabelled texts less the share that toxic
ones have in it (the class prior), and never lets it fall below zero, which
would mean that the model has started to learn single texts by heart.

Texts are sets of hashed words and word beginnings, so inflected forms of
an insult count together.  The model weighs the features that are found
clearly more often in toxic texts; a long harmless text has none of them.

Both training sets are bounded samples (``most_toxic``, ``most_unlabelled``)
chosen by a hash of the document id.

Defined results: NULL and empty texts have no features and get the score
of a text without toxic signs; without any toxic label, every score is 0;
repeated rows are scored each; a document is toxic if any of its labels
says so; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import drawn, hash_part, nested
from silverline.llm.textarrays import SIGNS, Words, text_chunks
from silverline.plans.common import materialize

BITS = 20
PREFIXES = (4, 5, 6)
OFTEN = 3
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def signs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hashed feature of every word and word beginning."""
    words = Words(LOWER[data], bounds, SIGNS)
    texts, features = [words.text], [words.word_hashes()]
    for length in PREFIXES:
        longer = np.flatnonzero(words.ends - words.starts > length)
        texts.append(words.text[longer])
        features.append(words.hashes(words.starts[longer], words.starts[longer] + length))
    return np.concatenate(texts), (np.concatenate(features) >> np.uint64(65 - BITS)).astype(np.int64) << 1


def present(texts: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once per text, and its odd neighbour too where it occurs ``OFTEN`` times or more."""
    both, counts = np.unique(texts << BITS | features, return_counts=True)
    both = np.concatenate([both, both[counts >= OFTEN] | 1])
    both.sort()
    return both >> BITS, both & ((1 << BITS) - 1)


@dataclass
class Model:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        weight = np.zeros(1 << BITS)
        weight[self.features] = self.weights
        texts, features = signs(data, bounds)
        used = (weight[features] != 0) | (weight[features | 1] != 0)
        texts, features = present(texts[used], features[used])
        total = np.bincount(texts, weight[features], len(bounds) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def train(texts: np.ndarray, found: np.ndarray, most: int, toxic: np.ndarray, prior: float, steps: int = 400,
          rate: float = 0.05, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights of ``most`` features and bias of least non-negative risk, by Adam steps on all texts.

    ``texts`` and ``found`` pair each text with each feature it has; few
    texts have more than a handful, so a step costs little.
    """
    w, m, v = (np.zeros(most + 1) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    share = np.where(toxic, prior / max(1, toxic.sum()), 1 / max(1, (~toxic).sum()))
    slope = lambda each: np.append(np.bincount(found, each[texts], most), each.sum())
    for step in range(1, steps + 1):
        z = np.bincount(texts, w[found], len(toxic)) + w[-1]
        as_toxic, signed = sigmoid(z), np.where(toxic, -share, share)
        harmless = signed @ np.logaddexp(0, z)
        gradient = slope(signed * as_toxic)
        if harmless >= 0:
            gradient -= slope(np.where(toxic, share * (1 - as_toxic), 0))
        else:  # step back from the overfitted part
            gradient = -gradient
        gradient += penalty * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient * gradient
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def telling_features(sample: DataFrame, most: int, prior: float, least_z: float = 4.0) -> np.ndarray:
    """Features with which a text is toxic three times in four, the clearest first.

    That is so where the prior times the feature's share
    in toxic texts makes up three quarters of its share in unlabelled ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            toxic = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
            for rows, data, bounds in text_chunks(batch.column(0)):
                texts, features = present(*signs(data, bounds))
                for kind in (0, 1):
                    found[kind] += np.bincount(features[toxic[rows][texts] == kind], minlength=1 << BITS)
        used = np.flatnonzero(found[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[1, used]), pa.array(found[0, used])], names=["f", "p", "u"])

    totals = dict(sample.groupBy("toxic").count().collect())
    p, u = totals.get(True, 0), totals.get(False, 0)
    if not p or not u:
        return np.zeros(0, np.int64)
    counts = sample.select("text", "toxic").mapInArrow(count, "f long, p long, u long").groupBy("f").agg(
        F.sum("p").alias("p"), F.sum("u").alias("u"))
    share = (F.col("p") + F.col("u") + 1) / F.lit(p + u + 2)
    z = (F.col("p") / F.lit(p) - F.col("u") / F.lit(u)) / F.sqrt(share * (1 - share) * (1 / p + 1 / u))
    best = counts.withColumn("z", z).where(
        (F.col("z") >= least_z) & (prior * F.col("p") / F.lit(p) >= 0.75 * F.col("u") / F.lit(u))).orderBy(F.desc("z"), "f").limit(most)
    return np.array([row["f"] for row in best.collect()], np.int64)


def fit(docs: DataFrame, labels: DataFrame, most_toxic: int = 4000, most_unlabelled: int = 12000,
        most_features: int = 1000) -> Model | None:
    """A model from ``key`` and ``text`` of documents and ``key`` and ``toxic`` of labels."""
    spark = docs.sparkSession
    labels = labels.groupBy("key").agg(F.max("toxic").alias("toxic")).where("toxic is not null")
    toxic, known = labels.agg(F.sum((F.col("toxic") > 0).cast("long")), F.count("*")).first()
    if not toxic:
        return None
    prior = min(0.9, toxic / known)
    confirmed = labels.where("toxic > 0").select("key")
    positives = drawn(confirmed, most_toxic).withColumn("toxic", F.lit(True))
    others = drawn(docs.select("key").join(confirmed, "key", "left_anti"), most_unlabelled).withColumn("toxic", F.lit(False))
    chosen = materialize(spark, positives.unionByName(others).withColumnRenamed("key", "chosen"), "toxicity_keys")
    # At most most_toxic + most_unlabelled short rows, so they may be broadcast.
    sample = docs.join(F.broadcast(chosen), F.col("key") == F.col("chosen")).select("key", "text", "toxic")
    sample = materialize(spark, sample, "toxicity_sample")
    features = telling_features(sample, most_features, prior)
    if not len(features):
        return None

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << BITS, -1)
        place[features] = np.arange(len(features))
        for batch in batches:
            for rows, data, bounds in text_chunks(batch.column(0)):
                texts, found = signs(data, bounds)
                used = (place[found] >= 0) | (place[found | 1] >= 0)
                texts, found = present(texts[used], found[used])
                used = place[found] >= 0
                texts, found = texts[used], found[used]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(texts, np.arange(len(bounds))).astype(np.int32)), pa.array(place[found]))
                yield pa.RecordBatch.from_arrays([batch.column(1)[rows], lists], names=["toxic", "found"])

    rows = sample.select("text", "toxic").mapInArrow(vectors, "toxic boolean, found array<long>").collect()
    rows.sort(key=lambda row: (row["toxic"], row["found"]))  # any order of tasks trains alike
    texts = np.repeat(np.arange(len(rows)), [len(row["found"]) for row in rows])
    found = np.fromiter((f for row in rows for f in row["found"]), np.int64, len(texts))
    return Model(features, *train(texts, found, len(features), np.array([row["toxic"] for row in rows], bool), prior))


def score(docs: DataFrame, model: Model | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The input rows in ``doc`` with their toxicity ``score``."""
    rows = nested(docs, keep, text=F.col(f"`{text}`"), score=F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in text_chunks(batch.column(1)):
                scores = model.scores(data, bounds) if model else np.zeros(len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(scores)], names=["doc", "score"])

    return rows.select("doc", "text").mapInArrow(run, rows.select("doc", "score").schema)


def held_out(key: Column) -> Column:
    """One document in three is never learned from."""
    return hash_part(key, 3) == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("key"), "toxic")
    model = fit(docs.select(F.col("doc_id").alias("key"), "text").where(~held_out(F.col("key"))),
                labels.where(~held_out(F.col("key"))))
    return score(docs, model, keep=["doc_id"]).select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "score",
                                     (F.col("score") >= 0.7).cast("int").alias("predicted"))
