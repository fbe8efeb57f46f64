"""Near duplicates of texts and vectors against all pairs, on made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from silverline.llm import jaccard, vectors
from silverline.llm.components import connected_components
from tests.llm.conftest import WORDS


def classes(ids, pairs):
    """Smallest id that links lead to, for each id."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(least[a], least[b])
            if (least[a], least[b]) != (m, m):
                least[a] = least[b] = m
                changed = True
    return least


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(0, 30)] + [(7, 7), (300, 200), (250, 300)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = classes({x for e in edges for x in e}, edges)
    assert {r.id: r.component for r in found.collect()} == {i: c for i, c in expected.items() if i != c}


def test_near_duplicate_texts_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BUCKET", 20)  # so that buckets split
    monkeypatch.setattr("silverline.llm.cells.BLOCK_ROWS", 16)  # and cells take several blocks
    draw = random.Random(5)
    fresh = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    texts = [" ".join(fresh(80)) for _ in range(60)]
    for size, copies in ((120, 60), (90, 12), (200, 5)):
        base = fresh(size)
        for _ in range(copies):
            words = list(base)
            for _ in range(draw.randrange(4)):
                words[draw.randrange(size)] = "new" + str(draw.randrange(1000))
            texts.append(" ".join(words))
    texts += ["", None, "  ", "two words", "two words", "two  words", texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    sets = []
    for text in texts:
        words = WORDS.findall(text or "")
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 5 * len(a & b) >= 4 * len(a | b)]
    expected = classes(range(len(texts)), pairs)
    found = {r.key: r for r in jaccard.near_duplicates(docs).collect()}
    for i, text in enumerate(texts):
        if sets[i]:
            assert found[i].class_id == expected[i] and found[i].n_links == sum(i in p for p in pairs)
        else:
            assert i not in found
    kept = {r.doc_id for r in jaccard.without_near_duplicates(docs).collect()}
    assert kept == {i for i, c in expected.items() if i == c}


def test_odd_and_missing_documents(odd_documents, no_documents):
    odd_documents = odd_documents.withColumns({name: F.lit("own") for name in ("of_key", "key", "class_id")})
    kept = jaccard.without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns and kept.where("of_key != 'own'").isEmpty()
    assert {r.doc_id for r in kept.collect()} == {1, 4, 5, 6, 7, 8, 9, 10, 11, None}
    assert jaccard.without_near_duplicates(no_documents).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    for name, size in {"CELL": 40, "BLOCK": 16, "SLICE": 5}.items():
        monkeypatch.setattr(vectors, name, size)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    x = centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 8)) * 0.25
    x[50:70] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] + [1.0] * 7), (404, [float("inf")] * 8), (405, [])]
    found = {r.key: r for r in vectors.vector_links(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v").collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    expected = classes(range(300), list(zip(*np.nonzero(near))))
    assert len(found) == len(rows)
    for i in range(300):
        assert (found[i].n_links, found[i].component_id) == (near[i].sum(), expected[i])
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(400, 406))


def test_vectors_without_groups_are_sent_to_few_tasks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 10)
    x = np.random.default_rng(7).normal(size=(600, 64)).astype(np.float32)
    x[1::50] = x[::50] + np.float32(0.01)
    sent, links = [], vectors.links_in_cells
    monkeypatch.setattr(vectors, "links_in_cells", lambda rows, *more, **options: sent.append(
        rows.agg(F.sum(F.octet_length("payload"))).first()[0]) or links(rows, *more, **options))
    found = vectors.vector_links(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<float>"), "id", "v")
    assert {r.key: r.component_id for r in found.where("n_links > 0").collect()} == {
        i + k: i for i in range(0, 600, 50) for k in (0, 1)}
    assert sent == [x.nbytes]


def test_no_vectors(spark):
    none = spark.createDataFrame([], "id long, v array<float>")
    assert vectors.vector_links(none, "id", "v").count() == 0
    bad = spark.createDataFrame([(1, None), (None, None)], "id long, v array<float>")
    assert vectors.vector_links(bad, "id", "v").agg(F.sum("n_links")).first()[0] == 0
