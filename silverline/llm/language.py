"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams (one to three
characters; share of the text's n-grams times log inverse document
frequency).  A multinomial logistic regression is trained on a bounded
sample per language by follow-the-regularised-leader steps whose L1 and L2
penalties leave most weights at zero.  A temperature, fitted on documents
kept out of training, then makes the scores honest probabilities.

Document frequencies cover every training document; only the labelled
sample for the weights is bounded (``per_language``).

Defined results: a NULL text, or one without any letter, is ``und`` with
score 0, as is every text when nothing could be learned; rows without a
language are not learned from but are predicted; repeated rows are
predicted each; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from silverline.llm.common import hash_part, nested
from silverline.llm.textarrays import slices

BITS = 14
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams that start at each character, one column for each length, and the texts' bounds."""
    bounds = np.cumsum([0] + [len(t) + 2 for t in texts])
    codes = np.frombuffer("".join([t + "\0\0" for t in texts]).encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([codes, np.zeros(2, np.uint32)])
    one, two, three = codes[:-2], codes[1:-1], codes[2:]
    grams = np.empty((len(one), 3), np.uint32)
    grams[:, 0] = one * np.uint32(0x9E3779B1)
    grams[:, 1] = (one * np.uint32(0x85EBCA6B) ^ two) * np.uint32(0xC2B2AE35)
    grams[:, 2] = (grams[:, 1] ^ three) * np.uint32(0x27D4EB2F)
    return grams >> np.uint32(32 - BITS), bounds


def text_parts(column: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    column = column.fill_null("")
    for rows in slices(np.asarray(pa.compute.binary_length(column)), 500_000):
        yield rows, column[rows].to_pylist()


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts with each n-gram; tasks send one number per n-gram."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for _, part in text_parts(batch.column(0)):
                grams, bounds = ngrams(part)
                for start, end in zip(bounds, bounds[1:]):
                    seen = np.zeros(1 << BITS, bool)
                    seen[grams[start:end].ravel()] = True
                    found += seen
                texts += len(part)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(found[used], texts))], names=["gram", "n"])

    total = np.zeros((1 << BITS) + 1, np.int64)
    for gram, n in docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        total[gram] = n
    return int(total[-1]), total[:-1]


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # n-gram by language, inverse document frequencies included
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> np.ndarray:
        """Scores of each text by language: the sum over its n-grams of share times weight."""
        grams, bounds = ngrams(texts)
        each = self.weights[grams[:, 0]] + self.weights[grams[:, 1]] + self.weights[grams[:, 2]]
        sums = np.add.reduceat(each, bounds[:-1], axis=0, dtype=np.float64)
        return (sums / (3 * np.diff(bounds))[:, None] + self.bias) / self.temperature


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class SparseRows:
    """Texts as the n-grams that they hold; only the rows asked for are spread out."""

    def __init__(self, grams: list[np.ndarray], shares: list[np.ndarray], idf: np.ndarray):
        self.grams, self.values, self.width = grams, [s * idf[g] for g, s in zip(grams, shares)], len(idf) + 1

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), self.width), np.float32)
        for i, row in enumerate(rows):
            x[i, self.grams[row]] = self.values[row]
        x[:, -1] = 1
        return x

    def times(self, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.array([self.values[r] @ weights[self.grams[r]] + weights[-1] for r in rows]).reshape(-1, weights.shape[1])


def train(x: SparseRows, y: np.ndarray, rows: np.ndarray, classes: int, l1: float = 1e-4, l2: float = 1e-4,
          rate: float = 0.5, epochs: int = 10, batch: int = 32, seed: int = 7) -> np.ndarray:
    """Weights by follow-the-regularised-leader on mini-batches of the given rows."""
    z, n = (np.zeros((x.width, classes)) for _ in range(2))
    target, w, order = np.eye(classes)[y], np.zeros((x.width, classes)), np.random.default_rng(seed)
    for _ in range(epochs):
        rows = order.permutation(rows)
        for at in range(0, len(rows), batch):
            part = rows[at:at + batch]
            some = x[part]
            gradient = some.T @ (softmax(some @ w) - target[part]) / len(part)
            grown = n + gradient * gradient
            z += gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            n = grown
            w = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1e-3 + np.sqrt(n)) / rate + l2))
    return w


def best_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature of least log loss on held-back documents."""
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss)) if len(y) else 1.0


def fit(docs: DataFrame, per_language: int = 400) -> Model | None:
    """A model from columns ``key``, ``text`` and ``lang``; at most ``per_language`` documents train each language."""
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    n, frequency = document_frequencies(known)
    if not n:
        return None
    idf = np.log((1 + n) / (1 + frequency)).astype(np.float32) + 1
    # Thinned to a few times the sample first, a common language sends few keys to the task that ranks them.
    sizes = known.groupBy(F.col("lang").alias("of_lang")).agg(F.count("*").alias("texts"))
    draw = F.shiftrightunsigned(F.xxhash64("key"), 11) / float(1 << 53)
    likely = known.select("key", "lang").join(F.broadcast(sizes), F.col("lang") == F.col("of_lang")).where(  # one row per language
        draw * F.col("texts") < 3 * per_language + 30)
    order = Window.partitionBy("lang").orderBy(draw, "key")
    chosen = likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    chosen = chosen.select(F.col("key").alias("chosen")).distinct()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, part in text_parts(batch.column(0)):
                grams, bounds = ngrams(part)
                sums = [np.bincount(grams[a:b].ravel(), minlength=1 << BITS) for a, b in zip(bounds, bounds[1:])]
                used = [np.flatnonzero(s) for s in sums]
                yield pa.RecordBatch.from_arrays([
                    batch.column(1)[rows], pa.array([u.astype(np.uint16).tobytes() for u in used], pa.binary()),
                    pa.array([(s[u] / s.sum()).astype(np.float32).tobytes() for s, u in zip(sums, used)], pa.binary())],
                    names=["lang", "grams", "shares"])

    # The chosen keys are bounded by languages times per_language, so they may be broadcast.
    sample = known.join(F.broadcast(chosen), F.col("key") == F.col("chosen"), "left_semi").select("text", "lang")
    sample = sample.mapInArrow(vectors, "lang string, grams binary, shares binary").collect()
    sample.sort(key=lambda row: (row["lang"], bytes(row["grams"]), bytes(row["shares"])))  # any order of tasks trains alike
    languages = sorted({row["lang"] for row in sample})
    if not sample:
        return None
    idf *= 10  # shares are small; the factor brings steps and penalties to a common scale
    x = SparseRows([np.frombuffer(row["grams"], np.uint16) for row in sample],
                   [np.frombuffer(row["shares"], np.float32) for row in sample], idf)
    y, every = np.array([languages.index(row["lang"]) for row in sample]), np.arange(len(sample))
    weights = train(x, y, every[every % 5 < 4], len(languages))
    held_back = every[every % 5 == 4]
    temperature = best_temperature(x.times(weights, held_back), y[held_back])
    return Model(languages, (weights[:-1] * idf[:, None]).astype(np.float32), weights[-1], temperature)


def identify(docs: DataFrame, model: Model | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The input rows in ``doc`` with ``lang_pred`` and its probability ``score``."""
    rows = nested(docs, keep, text=F.col(f"`{text}`"), lang_pred=F.lit("").cast("string"), score=F.lit(0.0))
    within = keep is None or text in keep  # then every text is sent once, among the row's own columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, part in text_parts(batch.column(0).field(text) if within else batch.column(1)):
                names, scores = [UNKNOWN] * len(part), np.zeros(len(part))
                if model:
                    chances = softmax(model.logits(part))
                    lettered = np.array([LETTER.search(t) is not None for t in part])
                    names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(chances.argmax(axis=1), lettered)]
                    scores = np.where(lettered, chances.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(names, pa.string()), pa.array(scores)],
                                                 names=["doc", "lang_pred", "score"])

    return rows.select("doc", *[] if within else ["text"]).mapInArrow(predict, rows.select("doc", "lang_pred", "score").schema)


def held_out(key: Column) -> Column:
    """One document in five is never learned from."""
    return hash_part(key, 5) == 0


def learnable(docs: DataFrame) -> DataFrame:
    return docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), "text", "lang")


def with_known_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose language is recognised with at least ``least_score``, with their own columns."""
    found = identify(docs, fit(learnable(docs)))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("doc.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language and its probability for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs, fit(learnable(docs)), keep=["doc_id"])
    return found.select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "lang_pred", "score")
