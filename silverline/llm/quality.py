"""Quality scores from an additive model that can be read as lookup tables.

Texts are described by a dozen measures (length, repetition, signs, digits,
lines and so on), each cut into bins.  Cyclic boosting adds one shallow tree
after another, feature by feature, to one lookup table per measure; the
pairs of measures that explain most of what is left then get tables of
their own in the same way.  A score is the sum of the looked-up values, so
any verdict can be traced to the measures behind it.

Measures are taken of every whole text in one pass.  The tables are fitted
on a bounded sample of labelled documents (``most_labelled``) chosen by a
hash of the document id.

Defined results: NULL and empty texts have measures of zero and are scored
by them; without labels every score is 0.5; with several labels a document
counts as good if any says so; repeated rows are scored each; an empty
table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import drawn, hash_part, nested
from silverline.llm.textarrays import Words, sums_by_text, text_chunks
from silverline.plans.common import materialize

MEASURES = ("words", "word_length", "distinct_words", "repeated_neighbours", "markup_signs", "punctuation", "digits",
            "capitals", "words_per_line", "short_words", "non_ascii")
_code = np.arange(256)
_KINDS = np.stack([
    np.isin(_code, list(b"#*$%&|<>")), np.isin(_code, list(b".,;:!?\"'()-")), (_code >= 48) & (_code < 58),
    (_code >= 65) & (_code < 91), _code == 10, _code >= 128], axis=1)


def measures(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per text, one column per measure; shares are per word or per distinct word."""
    words, texts = Words(data, bounds), len(bounds) - 1
    n = words.counts
    each = np.maximum(n, 1)
    hashes = words.word_hashes()
    owned = np.unique((words.text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    distinct = np.bincount((owned >> np.uint64(40)).astype(np.int64), minlength=texts)
    same = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    neighbours = np.bincount(words.text[1:][same], minlength=texts)
    lengths = words.ends - words.starts
    markup, points, digits, capitals, lines, wide = (sums_by_text(kind[data], bounds) for kind in _KINDS.T)
    short = np.bincount(words.text[lengths <= 2], minlength=texts)
    return np.column_stack([
        n, np.bincount(words.text, lengths, texts) / each, distinct / each, neighbours / each, markup / each,
        points / each, digits / each, capitals / each, n / (lines + 1), short / each, wide / each])


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def best_cut(g: np.ndarray, h: np.ndarray, smooth: float) -> tuple[float, int]:
    """Gain of the best split of ordered bins into two leaves, and where it lies."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0.0, 0
    all_g, all_h = g.sum(), h.sum()
    gain = left_g**2 / (left_h + smooth) + (all_g - left_g)**2 / (all_h - left_h + smooth) - all_g**2 / (all_h + smooth)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def shallow_tree(g: np.ndarray, h: np.ndarray, smooth: float, leaves: int = 3) -> np.ndarray:
    """Leaf value for each bin, from gradient and curvature per bin."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        cuts = [(*best_cut(g[a:b], h[a:b], smooth), a, b) for a, b in parts]
        gain, at, a, b = max(cuts)
        if gain <= 1e-9:
            break
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + smooth)
    return out


def quadrants(g: np.ndarray, h: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """The best tree on a pair: one cut along each measure, four leaves; its gain and its table."""
    cum = lambda t: np.pad(t.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    cg, ch = cum(g), cum(h)

    def leaves(c: np.ndarray) -> np.ndarray:
        low, left, top, whole = c[1:-1, 1:-1], c[1:-1, -1:], c[-1:, 1:-1], c[-1, -1]
        return np.stack([low, left - low, top - low, whole - left - top + low])

    lg, lh = leaves(cg), leaves(ch)
    gain = (lg**2 / (lh + smooth)).sum(axis=0)
    if not gain.size:
        return 0.0, np.zeros_like(g)
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    value = lg[:, a, b] / (lh[:, a, b] + smooth)
    table = np.empty_like(g)
    table[:a + 1, :b + 1], table[:a + 1, b + 1:], table[a + 1:, :b + 1], table[a + 1:, b + 1:] = value
    return float(gain[a, b] - cg[-1, -1]**2 / (ch[-1, -1] + smooth)), table


@dataclass
class AdditiveModel:
    """Bin edges and one table per measure, and one per chosen pair."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)])

    def logits(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for j, table in enumerate(self.tables):
            total += table[bins[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return total

    def scores(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(self.bins(x)))


def train(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 60, most_pairs: int = 5, bins: int = 24,
          rate: float = 0.1, smooth: float = 5.0) -> AdditiveModel:
    """Boost the measures in turn, then the pairs that explain most of the remaining error."""
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(x.shape[1])]
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    at, total = model.bins(x), np.full(len(x), model.base)
    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            p = sigmoid(total)
            grow = rate * shallow_tree(np.bincount(at[:, j], y - p, len(table)), np.bincount(at[:, j], p * (1 - p), len(table)), smooth)
            table += grow
            total += grow[at[:, j]]

    def pair_tree(i: int, j: int) -> tuple[float, np.ndarray]:
        shape, p = (len(model.tables[i]), len(model.tables[j])), sigmoid(total)
        cell = at[:, i] * shape[1] + at[:, j]
        sums = [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p))]
        return quadrants(*sums, smooth)

    gains = sorted(((pair_tree(i, j)[0], i, j) for i, j in combinations(range(x.shape[1]), 2)), reverse=True)
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for gain, i, j in gains[:most_pairs] if gain > 0}
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            grow = rate * pair_tree(i, j)[1]
            table += grow
            total += grow[at[:, i], at[:, j]]
    return model


def measured(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The input rows in ``doc`` with their ``measures``."""
    rows = nested(docs, keep, text=F.col(f"`{text}`"), measures=F.array().cast("array<double>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in text_chunks(batch.column(1)):
                x = measures(data, bounds)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], lists], names=["doc", "measures"])

    return rows.select("doc", "text").mapInArrow(run, rows.select("doc", "measures").schema)


def fit(rows: DataFrame, labels: DataFrame, most_labelled: int = 20000) -> AdditiveModel | None:
    """A model from ``key`` and ``measures`` of documents and ``key`` and ``good`` of labels."""
    labels = labels.groupBy("key").agg(F.max("good").alias("good")).where("good is not null")
    known = drawn(rows.join(labels, "key"), most_labelled, "measures").select("measures", "good").collect()
    if not known:
        return None
    return train(np.array([r["measures"] for r in known]), np.array([float(r["good"]) for r in known]))


def score(rows: DataFrame, model: AdditiveModel | None) -> DataFrame:
    """Measured rows with their ``score``."""
    schema = rows.withColumn("score", F.lit(0.0)).schema
    at = rows.columns.index("measures")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column(at).flatten()).reshape(-1, len(MEASURES))
            scores = model.scores(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return rows.mapInArrow(run, schema)


def held_out(key: Column) -> Column:
    """One document in five is never learned from."""
    return hash_part(key, 5) == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("key"), F.col("quality").alias("good"))
    rows = measured(docs, keep=["doc_id"]).select(F.col("doc.doc_id").alias("doc_id"), "measures")
    rows = materialize(spark, rows, "document_measures")
    model = fit(rows.select(F.col("doc_id").alias("key"), "measures").where(~held_out(F.col("key"))), labels)
    return score(rows, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                     (F.col("score") >= 0.3).cast("int").alias("predicted"))
