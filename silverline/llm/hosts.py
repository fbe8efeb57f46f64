"""Quality rules judged per host.

Each text is measured and tested against fixed rules.  Rule failures are
counted per host, the failure rate of every host is shrunk towards the
rate of all hosts by a beta prior estimated from the hosts themselves, and
the resulting verdict on the host decides how its documents are treated:

* ``trusted``: hardly anything fails there, so a single soft failure is
  taken for an unusual page and the document stays;
* ``mixed``: documents that fail a soft rule go;
* ``rejected``: nearly everything fails, so all its documents go.

A document that fails a base rule (too few words, too much repetition)
goes whatever its host.  A small host cannot be rejected or trusted on a
few documents, because the prior outweighs them.

Defined results: a NULL text has no words and fails the base rule; rows
without a host form one host of their own; repeated rows are judged each;
an empty table gives an empty table; columns of the input are returned
untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import nested, words
from silverline.plans.common import materialize

#: Characters that mark tables, code and markup remains rather than prose.
NOT_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5


@dataclass(frozen=True)
class HostLimits:
    """Shrunk failure rates from which a host is rejected, or up to which it is trusted."""

    rejected: float = 0.75
    trusted: float = 0.01


def measure(docs: DataFrame, text: str = "text", host: str = "source", keep: list[str] | None = None) -> DataFrame:
    """The input rows in ``doc`` with their host and rule measures."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = nested(docs, keep, host=F.col(f"`{host}`"), body=body, words=words(body),
                  lines=F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    rows = rows.select(
        "doc", "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("body", NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    return with_repeated_words(rows)


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Replace the words' ``hashes`` by ``n_repeat_words``: words in windows that occur at least twice.

    Most texts have no such window, which a set of window hashes shows.
    Otherwise equal windows are neighbours once sorted by hash; each
    repeated one covers its own five words, less those that the next one
    covers too.
    """
    last = F.size("hashes") - WINDOW
    # xxhash64 chains its arguments, so a window's hash depends on the order of its words.
    grams = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(
        *[F.get(F.col("hashes"), i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))
    rows = rows.select("*", grams.alias("grams")).drop("hashes")
    rows = rows.select("*", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), F.sort_array(F.transform(
        "grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ranked")).drop("grams")
    following = lambda column: F.slice(column, 2, F.size(column))
    pairs = F.zip_with("ranked", following("ranked"), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    rows = rows.select("*", starts.alias("starts")).drop("ranked")
    new = F.zip_with("starts", following("starts"), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.aggregate(new, F.lit(0), lambda total, n: total + n)
    return rows.select("*", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")).drop("starts")


def with_failures(measured: DataFrame) -> DataFrame:
    """Base and soft rule results."""
    n = F.col("n_words")
    base = (n < 10) | (100 * F.col("n_repeat_words") > 20 * n)
    soft = ((10 * F.col("n_symbols") > n)  # a symbol for every ten words
            | (2 * F.col("n_dup_lines") > F.col("n_lines"))  # more than half of the lines repeat
            | (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n))
    return measured.withColumns({"base_failed": base, "soft_failed": soft})


def host_verdicts(judged: DataFrame, limits: HostLimits = HostLimits()) -> DataFrame:
    """One row per host: shrunk failure rate and verdict.

    The prior's mean is the failure rate of all documents; its weight
    comes from how much more the hosts differ than chance alone explains.
    Only its two numbers pass through the driver.
    """
    failed = F.col("base_failed") | F.col("soft_failed")
    hosts = judged.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(failed.cast("long")).alias("n_failed"))
    hosts = materialize(judged.sparkSession, hosts, "host_failures")
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"),
                      F.sum(F.col("n_docs") * rate * rate).alias("squares")).first()
    mean, weight = beta_prior(total["hosts"], total["docs"] or 0, total["failed"] or 0, total["squares"] or 0.0)
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("host_rate", shrunk).withColumn(
        "host_verdict", F.when(shrunk >= limits.rejected, "rejected").when(shrunk <= limits.trusted, "trusted")
        .otherwise("mixed"))


def beta_prior(hosts: int, docs: int, failed: int, squares: float) -> tuple[float, float]:
    """Mean and weight (in documents) of the beta prior, by the method of moments.

    ``squares`` is the sum over hosts of documents times squared rate.
    """
    if not docs:
        return 0.5, 1.0
    mean = failed / docs
    noise = mean * (1 - mean)
    spread = squares / docs - mean * mean - noise * hosts / docs
    if spread <= 0 or noise <= 0:  # the hosts differ no more than chance would have it
        return mean, 1000.0
    return mean, min(1000.0, max(1.0, noise / spread - 1))


def judge(measured: DataFrame, limits: HostLimits = HostLimits()) -> DataFrame:
    """Measured rows with their rule results, host verdict and ``kept``.

    The measured rows are written once, so that texts are read and
    measured a single time for the host counts and the final verdict.
    """
    judged = materialize(measured.sparkSession, with_failures(measured), "measured_documents")
    verdicts = host_verdicts(judged, limits).select(F.col("host").alias("of_host"), "host_rate", "host_verdict")
    joined = judged.join(verdicts, F.col("host").eqNullSafe(F.col("of_host")), "left").drop("of_host")
    kept = ~F.col("base_failed") & (F.col("host_verdict") != "rejected") & (
        ~F.col("soft_failed") | (F.col("host_verdict") == "trusted"))
    return joined.withColumn("kept", kept)


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(measure(docs, text, host)).where("kept").select("doc.*")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, base rule result and final verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return judge(measure(docs, keep=["doc_id"])).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rate", "host_verdict")
