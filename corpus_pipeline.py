"""Prepare the document table for training: filter, deduplicate, mix and tokenize.

``STAGES`` lists the steps in order.  Each takes the documents that the
step before it kept and returns documents again, with all their columns;
the last returns token ids.  :func:`run` writes the result of every stage
to the shared folder, so a lost executor costs a re-read of one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import bpe, hosts, jaccard, language, mixing
from silverline.plans.common import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, judged with their host."""
    return hosts.keep_good_documents(docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language."""
    return language.with_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents until every source has its share of the words."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe.encode(docs, bpe.read_rank_file(), keep=["doc_id", "lang", "source"])
    return encoded.select("doc.*", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
