"""Merkle manifests, whitening and id files, compared with plain versions on made-up rows."""

import hashlib
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from silverline.llm import idfiles, manifest, whitening
from silverline.llm.order import stored_in_order, with_place
from silverline.session import run_folder


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The last node, and each leaf's siblings level by level."""
    paths, of = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in of[k]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        nodes, of = [h(*[nodes[k] for k in run]) for run in runs], [[x for k in run for x in of[k]] for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 4}, {None: 3, "": 1, "b": 800, "Z": 243, "é": 10, "a": 2, "c": 244}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    leaves = sorted(((g is not None, (g or "").encode(), g, k, h(str(g), str(k // 2))) for g, n in sizes.items() for k in range(n)),
                    key=lambda r: (r[:2], r[3]))
    rows = spark.createDataFrame([(r[2], r[3], r[4]) for r in leaves], "group string, k long, node string").orderBy(F.rand(1))
    found = {(r.group, r.k): r for r in manifest.build(rows, "k").rows.withColumn("folded", manifest.folded(F.col("node"), F.col("path"))).collect()}
    assert len(found) == len(leaves)
    trees = [(g, *plain_tree([r[4] for r in own])) for g, own in ((g, list(own)) for g, own in groupby(leaves, key=lambda r: r[2]))]
    root, above = plain_tree([t[1] for t in trees])
    for (group, subroot, paths), upper in zip(trees, above):
        for k, path in enumerate(paths):
            row = found[group, k]
            assert (row.subroot, row.root, row.folded) == (subroot, root, root)
            assert [(s.before, s.after) for s in row.path] == path + upper


def test_manifest_of_odd_rows(spark, odd_documents, no_documents):
    leaf = manifest.row_digest(F.col("doc_id"), F.col("text"))
    leaves = odd_documents.select("doc_id", F.col("source").alias("group"), leaf.alias("node"))
    rows = manifest.build(leaves, "doc_id").rows.collect()
    assert len(rows) == odd_documents.count() and len({r.root for r in rows}) == 1
    assert {r.node for r in rows if r.doc_id == 5} == {h("1:5", "-")}
    assert manifest.build(no_documents.select("doc_id", F.col("source").alias("group"), leaf.alias("node")), "doc_id").rows.count() == 0


def test_places_follow_the_order(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("x"))
    assert [r.x for r in with_place(stored_in_order(rows, "numbered", "x")).orderBy("place").collect()] == sorted(k * 7919 % 5003 for k in range(5000))


def whitened(spark, vectors, most=32):
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "id long, v array<float>, n int")
    return whitening.whiten(rows, "id", "v", most).orderBy("key").collect()


def test_whitening_equals_numpy(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(3000, 6)) @ random.normal(size=(6, 6)) + 5).astype(np.float32).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [3e38] * 6]
    rows = whitened(spark, vectors + odd + vectors[:1], 4)
    x = np.floor(64 * np.array(vectors + vectors[:1], np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert [r.key for r in rows] == [*range(3000), 3005]
    assert [r.deviation for r in rows] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    centred = (n * x - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r.whitened for r in rows])
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-8)
    assert np.allclose(rows[0].explained, values[::-1][:4] / values.sum()) and rows[0].identity_error < 1e-8


def test_whitening_of_few_or_equal_vectors(spark):
    assert whitened(spark, [[1.0, 2.0]] * 3) == [] == whitened(spark, [None])
    flat = whitened(spark, [[1.0, 2.0], [3.0], [], [5.0, 2.0]])  # short vectors are padded
    assert len(flat) == 4 and len(flat[0].whitened) == 2
    line = whitened(spark, [[float(k), 7.0] for k in range(5)])
    assert [len(r.whitened) for r in line] == [1] * 5


@pytest.mark.parametrize("numbers", [[], [5], [0] * 700, [-2**63, 0, 2**63 - 1], [k * k * 977 - 10**9 for k in range(3000)]])
def test_ascending_numbers(numbers):
    stored = idfiles.Ascending.of(np.array(numbers, np.int64))
    back, end = idfiles.Ascending.read(memoryview(b"xyz" + stored.tobytes()), 3)
    assert end == 3 + len(stored.tobytes())
    for start, stop in ((0, len(numbers)), (len(numbers) // 2, len(numbers)), (1, 2), (255, 513), (2, 2)):
        assert back.select(start, min(stop, len(numbers))).tolist() == numbers[start:stop]


def test_boundaries_take_little_space():
    starts = np.cumsum(np.random.default_rng(1).integers(1, 1000, 100_000))
    assert len(idfiles.Ascending.of(starts).tobytes()) * 8 < 12 * len(starts)  # a table of offsets takes 64 bits each


def test_id_files_equal_the_tokenizer(spark, odd_documents, monkeypatch):
    definition = idfiles.read_definition()
    extra = spark.createDataFrame([(10**12, "tokens <|endoftext|> é\n\n  x " * 40000), (-5, "minus")], "doc_id long, text string")
    docs = odd_documents.unionByName(extra, allowMissingColumns=True)
    path = run_folder(spark, "id_files")
    idfiles.write_ids(docs, path, definition)
    words = Tokenizer.from_str(definition)
    words.encode_special_tokens = True
    expected = sorted((r.doc_id is not None, r.doc_id or 0, [*words.encode(r.text or "", add_special_tokens=False).ids, 0])
                      for r in docs.collect())
    found = sorted(idfiles.read_ids(spark, path).collect(), key=lambda r: r.start)
    crcs = lambda rows: sorted(rows, key=str)
    assert crcs((r.key, r.n_ids, r.ids_crc32) for r in found) == crcs(
        (k if named else None, len(ids), zlib.crc32(np.array(ids, "<u4"))) for named, k, ids in expected)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_ids for r in found])[:-1].tolist()
    assert [r.key for r in found] == sorted([r.key for r in found], key=lambda k: (k is not None, k or 0))
    one = next(r.content for r in spark.read.format("binaryFile").load(path).where("length > 0").collect() if r.path.endswith(".txt"))
    file = idfiles.IdFile(one)
    assert sum(len(file.document(k)) for k in range(file.documents)) == len(file.ids)


def test_no_documents_give_no_ids(spark, no_documents):
    path = run_folder(spark, "id_files")
    idfiles.write_ids(no_documents, path, idfiles.read_definition())
    assert idfiles.read_ids(spark, path).count() == 0


def test_pieces_encode_like_whole_texts_and_only_once():
    definition = idfiles.read_definition()
    words, encoder = idfiles.tokenizer(definition), idfiles.PieceEncoder(idfiles.tokenizer(definition))
    # Made-up texts of characters that part words, look as if they did, or take several bytes.
    signs = [*"aZé×÷ß1²'.,-_<|>\n\n\t\r\x0b\x1c\x00\x85\xa0\u1680\u2003\u200b\u2028\u3000漢かя😀\u0301", " ", "  ", " \n", "'s", "don't", "<|endoftext|>"]
    random = np.random.default_rng(1)
    texts = ["", " ", "\n", "x" * 500, *("".join(random.choice(signs, size)) for size in random.integers(1, 30, 3000))]
    whole = [found.ids + [0] for found in words.encode_batch_fast(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.texts(pa.array(texts), 0)] == whole
    asked, ids_of = [], encoder.encode_lines
    encoder.encode_lines = lambda pieces: asked.extend(pieces) or ids_of(pieces)
    list(encoder.texts(pa.array(["One word, one more word", "and one word, once more"] * 50), 0))
    assert len(asked) == len(set(asked)) < 10
