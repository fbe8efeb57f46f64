"""Byte-level BPE encoding and decoding of whole text columns.

A split pattern cuts every text into pieces.  The distinct pieces of a
batch that no earlier batch had are laid out as the rows of padded
matrices of similar length.  In each round every row merges its leftmost
pair of lowest rank: ranks come from a hash table of all pairs whose
joined bytes are in the vocabulary, merged columns close up, and rows
without a known pair leave the matrix.  Texts are then put together from
their encoded pieces.

The vocabulary is a bounded file (under a megabyte for 50,000 tokens) that
the driver reads and sends along with the tasks, so executors need no copy.

Defined results: NULL and empty texts have no tokens; special tokens in a
text are ordinary text; any text decodes to its own UTF-8 bytes; repeated
rows are encoded each; an empty table gives an empty table.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import nested
from silverline.llm.textarrays import Ranges, slices, text_chunks

#: Contractions, then runs of letters, digits or other signs with the space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
#: Longer rows merge all pairs of one rank in a round where that gives the same result.
LONG = 256
#: Bytes of pieces and cuttings that a task remembers, and what Python adds to each.
REMEMBERED, ENTRY = 32_000_000, 250
#: Bytes of text, and token ids, worked on at once.
TEXT_BYTES, IDS = 1_000_000, 500_000
#: First bytes of characters that are certainly not white space.
VISIBLE = np.array([32 < b < 127 or b > 0xC2 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])


class PairTable:
    """Ranks of token pairs in an open-addressing hash table, looked up for whole arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        self.bits = max(4, int(len(rank) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NONE, np.int32)
        keys, self.probes = self.key(left, right), 0
        slots = self.slot(keys)
        while len(keys):
            self.probes += 1
            free = self.keys[slots] < 0
            first = np.unique(slots[free], return_index=True)[1]
            placed = np.flatnonzero(free)[first]
            self.keys[slots[placed]], self.ranks[slots[placed]] = keys[placed], rank[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, rank, slots = keys[rest], rank[rest], (slots[rest] + 1) & (len(self.keys) - 1)

    @staticmethod
    def key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 31 | right

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``NONE`` where it has none or a side is padding (negative)."""
        keys = self.key(left, right)
        slots, out = self.slot(keys), np.full(keys.shape, NONE, np.int32)
        known = self.keys[slots]
        found = known == keys
        out[found] = self.ranks[slots[found]]
        open_ = np.nonzero(~found & (known >= 0))
        for _ in range(self.probes - 1):
            if not len(open_[0]):
                break
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            known = self.keys[slots[open_]]
            hit = known == keys[open_]
            at = tuple(x[hit] for x in open_)
            out[at] = self.ranks[slots[at]]
            open_ = tuple(x[~hit & (known >= 0)] for x in open_)
        out[(left < 0) | (right < 0)] = NONE
        return out


class Vocabulary:
    """Tokens by id (which is their merge rank) from a rank file."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.first = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(self.ranks[token[:k]], self.ranks[token[k:]], rank) for token, rank in self.ranks.items()
                 for k in range(1, len(token)) if token[:k] in self.ranks and token[k:] in self.ranks]
        self.pairs = PairTable(*np.array(pairs or [(0, 0, NONE)], np.int32).T)
        self.split = regex.compile(PATTERN)
        self.forget()
        listed = [self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)]
        self.token_sizes = np.array([len(t) for t in listed])
        self.token_bytes = np.frombuffer(b"".join(listed), np.uint8)

    def forget(self) -> None:
        """Drop what was encoded so far."""
        self.known: dict[str, bytes] = {}  # pieces
        self.cuttings: dict[bytes, bytes] = {}
        self.remembered = 0

    def merge(self, rows: np.ndarray) -> np.ndarray:
        """The merged rows, padded with -1."""
        done = np.full_like(rows, -1)
        keep, every = np.arange(len(rows)), np.arange(len(rows))
        ranks = self.pairs(rows[:, :-1], rows[:, 1:])
        while True:
            at = ranks.argmin(axis=1)
            best = ranks[every, at]
            over = best == NONE
            if over.any():
                done[keep[over], :rows.shape[1]] = rows[over]
                rows, ranks, keep, at, best = (x[~over] for x in (rows, ranks, keep, at, best))
                every = every[:len(rows)]
            if not len(rows):
                return done
            columns = np.arange(rows.shape[1] - 1)
            rows[every, at] = best
            rows = np.take_along_axis(rows, columns + (columns >= at[:, None] + 1), axis=1)
            if rows.shape[1] == 1:
                done[keep, :1] = rows
                return done
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), axis=1)
            for side in (at - 1, at):
                ok = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                ranks[ok, side[ok]] = self.pairs(rows[ok, side[ok]], rows[ok, side[ok] + 1])

    def merge_long(self, row: np.ndarray) -> np.ndarray:
        """Merge one long row, all pairs of the lowest rank at once.

        That equals merging them one by one, left to right, unless a merge
        creates a pair of still lower rank; then only the leftmost merges.
        """
        ranks = self.pairs(row[:-1], row[1:])
        while len(ranks) and (best := ranks.min()) != NONE:
            at = np.flatnonzero(ranks == best)
            starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # of runs that overlap, every second one merges
            at = at[(np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))) % 2 == 0]
            for chosen in (at, at[:1]):
                merged = np.delete(row, chosen + 1)
                now = chosen - np.arange(len(chosen))
                merged[now] = best
                after = np.delete(ranks, chosen)
                beside = np.concatenate([now - 1, now])
                beside = beside[(beside >= 0) & (beside < len(after))]
                after[beside] = self.pairs(merged[beside], merged[beside + 1])
                if len(chosen) == 1 or not len(beside) or after[beside].min() >= best:
                    break
            row, ranks = merged, after
        return row

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that are not known yet, in matrices of similar row length."""
        texts = sorted(pieces, key=len)
        codes = [p.encode("utf-8", "replace") for p in texts]
        self.remembered += sum(map(len, codes)) * 2 + ENTRY * len(codes)
        lengths = np.fromiter(map(len, codes), np.int64, len(codes))
        order, at = np.argsort(lengths, kind="stable"), 0
        while at < len(order):
            width = int(lengths[order[at]])
            widest = max(width + 1, width * 5 // 4)
            to = min(int(np.searchsorted(lengths[order], widest, "right")), at + max(1, 250_000 // widest))
            rows = order[at:to] if width <= LONG else order[at:at + 1]
            initial = self.first[np.frombuffer(b"".join([codes[i] for i in rows]), np.uint8)]
            if width > LONG:
                ids, counts = self.merge_long(initial), np.array([0])
            else:
                matrix = np.full((len(rows), widest), -1, np.int32)
                matrix[np.arange(widest) < lengths[rows][:, None]] = initial
                matrix = self.merge(matrix)
                ids, counts = matrix[matrix >= 0], (matrix >= 0).sum(axis=1)
            flat, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
            ends[-1] = len(flat)
            for i, start, end in zip(rows.tolist(), [0, *ends], ends):
                self.known[texts[i]] = flat[start:end]
            at += len(rows)
        for text, code in zip(texts, codes):
            if (whole := self.ranks.get(code)) is not None:
                self.known[text] = int(whole).to_bytes(4, "little")

    def encode_pieces(self, cut: list[list[str]]) -> list[bytes]:
        self.learn({p for pieces in cut for p in pieces} - self.known.keys())
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def encode_strings(self, texts: list[str]) -> list[bytes]:
        """The ids of each string as little-endian 32-bit integers."""
        return self.encode_pieces([self.split.findall(t) for t in texts])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a chunk (UTF-8 bytes and text bounds), and the bounds of each text's ids.

        No piece holds a space after its first character, so texts may be
        cut at every space before a visible character.  Equal cuttings,
        told apart by 64-bit hashes, are encoded once.
        """
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & VISIBLE[data[1:]]
        cut[bounds] = True
        cut[len(data)] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        _, first, which = np.unique(Ranges(data).hashes(starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        cuttings = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        if self.remembered > REMEMBERED:
            self.forget()
        new = [c for c in cuttings if c not in self.cuttings]
        self.remembered += sum(map(len, new)) * 2 + ENTRY * len(new)
        self.cuttings.update(zip(new, self.encode_strings([c.decode("utf-8", "replace") for c in new])))
        ids = [self.cuttings[c] for c in cuttings]
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = gather(np.frombuffer(b"".join(ids), np.int32), counts, which)
        return flat, np.append(0, np.cumsum(counts[which]))[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that all ids stand for, and the bounds of each text's bytes."""
        return gather(self.token_bytes, self.token_sizes, ids), np.append(0, np.cumsum(self.token_sizes[ids]))[bounds]


def gather(flat: np.ndarray, counts: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Join the chosen of the lists that lie one after the other in ``flat``, ``counts`` long each."""
    starts, sizes = (np.cumsum(counts) - counts)[which], counts[which]
    shift = starts - (np.cumsum(sizes) - sizes)
    return flat[np.repeat(shift, sizes) + np.arange(sizes.sum())]


@lru_cache(maxsize=1)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """Built once per worker."""
    return Vocabulary(rank_file)


def texts_from(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte strings that lie one after the other in ``data``."""
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, buffers).cast(pa.binary())


def encode(docs: DataFrame, rank_file: bytes, text: str = "text", keep: list[str] | None = None,
           decoded: bool = False) -> DataFrame:
    """The input rows in ``doc`` with their token ids in ``ids``.

    With ``decoded``, the same worker turns the ids back into bytes, in a
    column of that name.
    """
    rows = nested(docs, keep, text=F.col(f"`{text}`"), ids=F.array().cast("array<int>"), decoded=F.lit(b"").cast("binary"))
    names = ["doc", "ids", "decoded"] if decoded else ["doc", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(rank_file)
        try:
            for batch in batches:
                for part, data, bounds in text_chunks(batch.column(1), TEXT_BYTES):
                    ids, ends = words.encode(data, bounds)
                    found = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))]
                    if decoded:
                        found.append(texts_from(*words.decode(ids, ends)))
                    yield pa.RecordBatch.from_arrays([batch.column(0)[part], *found], names=names)
        finally:
            words.forget()  # the worker lives on and serves other queries

    return rows.select("doc", "text").mapInArrow(run, rows.select(*names).schema)


def decode(encoded: DataFrame, rank_file: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for."""
    schema = encoded.withColumn("decoded", F.lit(b"").cast("binary")).schema
    at = encoded.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(rank_file)
        for batch in batches:
            for part in slices(np.asarray(pc.list_value_length(batch.column(at))), IDS):
                rows = batch.slice(part.start, part.stop - part.start)
                lists = rows.column(at)
                bounds = np.asarray(lists.offsets)
                texts = texts_from(*words.decode(np.asarray(lists.values)[bounds[0]:bounds[-1]], bounds - bounds[0]))
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def read_rank_file(path: str | None = None) -> bytes:
    """A rank file, by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()


def digest(ids: Column) -> Column:
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the bytes they decode to, for every document."""
    ranks = read_rank_file()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode(docs, ranks, keep=["doc_id"], decoded=True).select(
        "doc.doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
