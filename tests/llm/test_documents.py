"""Rules, mixing, language, toxicity, quality and tokens on small made-up documents."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from silverline.llm import bpe, hosts, language, mixing, quality, toxicity
from silverline.llm.common import drawn
from silverline.llm.textarrays import text_chunks
from tests.llm.conftest import WORDS


def measures_of(text):
    """The rule measures, the slow way."""
    words = WORDS.findall(text or "")
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {p for at in places.values() if len(at) > 1 for i in at for p in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated))


def test_rule_measures_equal_brute_force(spark, odd_documents):
    more = spark.createDataFrame([(20, "a b c d e\na b c d e\n\n \na b c d e f # |"), (21, "a " * 40), (22, "a b c d e f a b c d e")],
                                 "doc_id long, text string").withColumn("source", F.lit("x"))
    docs = odd_documents.select("doc_id", "text", "source").unionByName(more)
    rows = hosts.measure(docs).select("doc.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(rows) == 17
    for text, *found in rows:
        assert tuple(found) == measures_of(text)


def test_a_bad_host_loses_its_documents_and_a_small_one_does_not(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), " ".join(f"w{i} |" for i in range(30))
    rows = [(i, bad if i % 10 else good, "junk") for i in range(200)] + [(1000 + i, good, "fine") for i in range(400)]
    rows += [(2000, bad, "tiny"), (2001, good, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in hosts.keep_good_documents(docs).collect()}
    assert kept == {1000 + i for i in range(400)} | {2001}


def test_beta_prior_is_heavy_where_hosts_are_alike():
    assert hosts.beta_prior(2, 200, 20, 200 * 0.01)[1] == 1000
    assert hosts.beta_prior(2, 200, 100, 200 * 0.4)[1] < 10
    assert hosts.beta_prior(0, 0, 0, 0.0) == (0.5, 1.0)


def test_mix_meets_its_targets(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(["w"] * draw.choice([5, 20, 90, 400])), "abcd"[i % 4] if i % 9 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(mixing.sized(docs), mixing.alternating_weights)
    found = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                        F.max("copies").alias("most"), F.min("copies").alias("least")).collect()
    assert len(found) == 5
    for row in found:
        assert row.taken == pytest.approx(row.target, rel=0.02) and 0 <= row.least <= row.most <= 2
    again = mixing.mix(mixing.sized(docs.repartition(7)), mixing.alternating_weights)
    pick = lambda df: {(r.doc.doc_id, r.copies) for r in df.select("doc", "copies").collect()}
    assert pick(mixed) == pick(again)


def test_targets_stop_at_the_limit_and_share_the_rest():
    targets = mixing.weighted_targets({"a": 10, "b": 100, "c": 100}, {"a": 3.0, "b": 1.0, "c": 2.0}, 315, 2)
    assert targets == pytest.approx({"a": 20, "b": 295 / 3, "c": 590 / 3})
    assert mixing.weighted_targets({"a": 0, "b": 0}, {"a": 3.0, "b": 1.0}, 0, 2) == {"a": 0, "b": 0}


def test_language_is_learned_and_predicted(spark):
    draw = random.Random(1)
    sounds = {"en": ["th", "ing", "er", "and"], "fr": ["eau", "é", "ou", "ment"]}
    text = lambda lang: " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(200) for lang in [("en", "fr")[i % 2]]]
    docs = spark.createDataFrame(rows, "key long, text string, lang string")
    model = language.fit(docs.where("key < 150"))
    found = language.identify(docs.where("key >= 150"), model).select("doc.lang", "lang_pred", "score").collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in found)
    silent = language.identify(spark.createDataFrame([(None,), ("",), ("12 ½ !",)], "text string"), model).collect()
    assert {(r.lang_pred, r.score) for r in silent} == {("und", 0.0)}


def test_toxic_words_are_found_whatever_their_ending(spark):
    draw = random.Random(2)  # harmless and "toxic" words are made up
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    rows = []
    for i in range(900):
        words = [word() for _ in range(40)]
        if i % 6 == 0:
            words[3:5] = ["zorrk" + draw.choice(["a", "in", "ot"]), "Zorrkel!"]
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "key long, text string, toxic int")
    labels = docs.where("key < 600 and key % 5 < 2").select("key", "toxic")
    model = toxicity.fit(docs.where("key < 600").select("key", "text"), labels)
    found = toxicity.score(docs.where("key >= 600"), model).select("doc.toxic", "score").collect()
    wrong = [(r.toxic, r.score) for r in found if (r.score >= 0.7) != bool(r.toxic)]
    assert not wrong


def test_additive_model_learns_shapes_and_interactions():
    x = np.random.default_rng(1).random((6000, 4))
    y = ((x[:, 0] > 0.3) & (x[:, 0] < 0.7) | ((x[:, 1] > 0.5) & (x[:, 2] > 0.5))).astype(float)
    model = quality.train(x[:4000], y[:4000])
    assert ((model.scores(x[4000:]) > 0.5) == y[4000:]).mean() > 0.95
    assert (1, 2) in model.pairs


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.read_rank_file())


def test_tokens_equal_the_public_encoder(vocabulary):
    draw = random.Random(4)
    texts = ["", " ", "a  b   c \n d\n  e  ", "a  b 　c", "<|endoftext|>", "ab" * 900, "a" * 999, "it's 1234 été 中文 😀"]
    texts += ["".join(draw.choices("étaoin shrdlu\n\t.,'s<|>中1 ", k=draw.choice([3, 40, 700]))) for _ in range(300)]
    peer = tiktoken.Encoding("peer", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for rows, data, bounds in text_chunks(pa.array(texts), 5000):
        ids, ends = vocabulary.encode(data, bounds)
        for text, a, b in zip(texts[rows], ends, ends[1:]):
            assert ids[a:b].tolist() == peer.encode_ordinary(text)
        assert vocabulary.decode(ids, ends)[0].tobytes() == data.tobytes()


def test_odd_and_missing_rows_keep_their_columns(spark, odd_documents, no_documents):
    ranks = bpe.read_rank_file()
    for docs in (odd_documents, no_documents):
        n = docs.count()
        model = language.fit(language.learnable(docs))
        labels = docs.select(F.col("doc_id").alias("key"), F.lit(1).alias("toxic"), F.lit(1).alias("good"))
        texts = docs.select(F.col("doc_id").alias("key"), "text")
        results = [
            hosts.judge(hosts.measure(docs)), mixing.mix(mixing.sized(docs), mixing.alternating_weights),
            language.identify(docs, model), toxicity.score(docs, toxicity.fit(texts, labels)), bpe.encode(docs, ranks)]
        measured = quality.measured(docs)
        results.append(quality.score(measured, quality.fit(measured.select(F.col("doc.doc_id").alias("key"), "measures"), labels)))
        for result in results:
            back = result.select("doc.*")
            assert back.columns == docs.columns
            assert back.exceptAll(docs).count() == 0 and back.count() == n
        decoded = bpe.decode(bpe.encode(docs, ranks), ranks)
        assert decoded.where(F.decode("decoded", "UTF-8") != F.coalesce("doc.text", F.lit(""))).count() == 0
        for stage in (hosts.keep_good_documents, language.with_known_language, mixing.mixed_documents):
            assert stage(docs).columns == docs.columns
            stage(docs).collect()


def test_samples_hold_the_rows_of_least_hash(spark):
    rows = spark.range(20000).select(F.col("id").alias("key"))
    for most in (0, 7, 500, 30000):
        assert drawn(rows, most).collect() == rows.orderBy(F.xxhash64("key"), "key").limit(most).collect()
    assert drawn(rows.where("key < 0"), 5).isEmpty()
