"""Every query and the corpus pipeline, run over whole tables: the odd copy, and empty ones."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from silverline.llm import bpe, hosts, idfiles, jaccard, language, manifest, mixing, quality, toxicity, vectors, warc, whitening
from silverline.session import run_folder

QUERIES = [
    (mixing.source_mix, "documents"), (hosts.document_quality_rules, "documents"), (language.document_languages, "documents"),
    (toxicity.document_toxicity, "documents"), (jaccard.document_near_duplicates, "documents"), (bpe.document_tokens, "documents"),
    (vectors.embedding_near_duplicates, "embeddings"), (warc.page_archives, "pages"), (quality.document_quality, "documents"),
    (manifest.document_proofs, "documents"), (idfiles.document_id_files, "documents"),
]


@pytest.fixture(scope="module")
def empty_dir(spark, odd_dir):
    """The tables of the training-data queries without rows."""
    path = run_folder(spark, "empty_tables")
    for name in ("documents", "embeddings", "pages", "labels", "conversations"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("query, table", QUERIES, ids=lambda x: getattr(x, "__name__", x))
def test_every_row_has_a_result(spark, odd_dir, empty_dir, query, table):
    key = {"documents": "doc_id", "embeddings": "vec_id", "pages": "page_id"}[table]
    found = query(spark, odd_dir).select(key)
    own = spark.read.parquet(f"{odd_dir}/{table}.parquet").select(key)
    assert found.exceptAll(own).count() == 0 and found.count() == own.count()
    assert query(spark, empty_dir).count() == 0


def test_whitened_rows_are_those_with_usable_vectors(spark, odd_dir, empty_dir):
    found = whitening.whitened_embeddings(spark, odd_dir)
    own = spark.read.parquet(f"{odd_dir}/embeddings.parquet").where(F.coalesce(whitening.usable(F.col("embedding")), F.lit(False)))
    assert found.where("component = 1").count() == own.count()
    assert whitening.whitened_embeddings(spark, empty_dir).count() == 0


def test_pipeline_on_odd_and_empty_tables(spark, odd_dir, empty_dir):
    for folder in (odd_dir, empty_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
        kept = corpus_pipeline.run(spark, folder)
        assert kept.select("doc_id").distinct().exceptAll(docs.select("doc_id").distinct()).count() == 0
        assert kept.where(F.size("ids") != F.col("n_tokens")).count() == 0
        assert (kept.count() > 0) == (docs.count() > 0)
