"""Token ids in binary files, with document boundaries in near-minimal space.

A file holds the ids of consecutive documents, one after the other, in two or
four bytes each.  Where a document starts is an ascending sequence, and so are
the documents' own ids; both are stored in Elias-Fano form: the low bits of
every number packed together, the high bits as gaps in a bit string.  The
places of every 256th one-bit are kept as well, so :meth:`Ascending.select`
finds any number by reading a few bytes, and no table of 64-bit offsets is
stored or built.

Layout, little-endian: ``HEADER``; the documents' starts; their ids; the token
ids.  The header gives the number of token ids in all earlier files, so a file
is of use on its own.  Files are written and read through Spark and can lie in
any store that it reaches.

Defined results: NULL and empty texts hold the end id alone; documents are
ordered by id, those without one first, and repeated ones by a hash of their texts;
special tokens in a text are ordinary text; an empty table gives an empty
folder, and that an empty table.

Most words of a text are known from earlier ones.  Where the tokenizer's own
rules part texts at white space and signs, each worker encodes a piece between
two such places once and then looks up its ids; other tokenizers get whole texts.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from silverline.llm.order import marked, with_earlier
from silverline.llm.textarrays import SIGNS, WHITE_SPACE, slices, text_chunks
from silverline.session import run_folder

#: Magic, bytes per token id, documents, documents without an id, token ids, token ids in earlier files.
HEADER = struct.Struct("<4sIQQQQ")
MAGIC = b"TKEF"
#: Count, smallest number, low bits, bytes of the high part.
NUMBERS = struct.Struct("<QqIQ")
SAMPLE = 256
#: Token ids of a file (a longer document has a file of its own), and characters encoded at once.
FILE_IDS, PART_CHARS = 1_000_000, 200_000
#: A space between two visible characters always starts a new piece for the tokenizer.
SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")
#: Bytes of text cut into pieces at once; pieces that a worker keeps, and their greatest length in bytes.
CUT_BYTES, KEPT_PIECES, KEPT_BYTES = 8_000_000, 1_000_000, 40
VISIBLE_SIGNS = SIGNS & (np.arange(256) > 32) & (np.arange(256) < 127)
LETTERS_DIGITS = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
#: Pieces that can be encoded in one text, a line each.
PLAIN = regex.compile(r" ?[^\s\x1c-\x1f]+")


class Ascending:
    """A sequence of ascending 64-bit numbers in Elias-Fano form."""

    def __init__(self, count: int, least: int, low_bits: int, samples: np.ndarray, high: np.ndarray, low: np.ndarray):
        self.count, self.least, self.low_bits, self.samples, self.high, self.low = count, least, low_bits, samples, high, low

    @classmethod
    def of(cls, numbers: np.ndarray) -> Ascending:
        count, least = len(numbers), int(numbers[0]) if len(numbers) else 0
        above = numbers.astype(np.int64).view(np.uint64) - np.int64(least).view(np.uint64)  # right even where int64 would overflow
        low_bits = max(0, (int(above[-1]) // count).bit_length() - 1) if count else 0
        places = (above >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        high[places] = 1
        low = above[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)
        return cls(count, least, low_bits, places[::SAMPLE].astype("<u4"), np.packbits(high, bitorder="little"),
                   np.packbits(low.astype(np.uint8).ravel(), bitorder="little"))

    def select(self, start: int, end: int) -> np.ndarray:
        """The numbers at places ``start`` to ``end``, the last excluded."""
        if start >= end:
            return np.zeros(0, np.int64)
        first, last = start // SAMPLE, -(-end // SAMPLE)
        bit = int(self.samples[first]) // 8 * 8
        stop = int(self.samples[last]) // 8 + 1 if last < len(self.samples) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[bit // 8:stop], bitorder="little")) + bit
        ones = ones[ones >= self.samples[first]][start - first * SAMPLE:end - first * SAMPLE]
        high = (ones - np.arange(start, end)).astype(np.uint64)
        from_bit, to_bit = start * self.low_bits, end * self.low_bits
        bits = np.unpackbits(self.low[from_bit // 8:-(-to_bit // 8)], bitorder="little")[from_bit % 8:][:to_bit - from_bit]
        low = bits.reshape(end - start, self.low_bits).astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)
        above = (high << np.uint64(self.low_bits)) + low.sum(axis=1, dtype=np.uint64)
        return (above + np.int64(self.least).view(np.uint64)).view(np.int64)

    def tobytes(self) -> bytes:
        return b"".join([NUMBERS.pack(self.count, self.least, self.low_bits, len(self.high)),
                         self.samples.tobytes(), self.high.tobytes(), self.low.tobytes()])

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[Ascending, int]:
        """The sequence that starts at a byte, and the byte after it."""
        count, least, low_bits, high = NUMBERS.unpack_from(data, at)
        parts, at = [], at + NUMBERS.size
        for dtype, items in (("<u4", -(-count // SAMPLE)), ("u1", high), ("u1", -(-count * low_bits // 8))):
            parts.append(np.frombuffer(data, dtype, items, at))
            at += parts[-1].nbytes
        return cls(count, least, low_bits, *parts), at


class IdFile:
    """One file: random access to the documents and their token ids."""

    def __init__(self, data: bytes):
        magic, self.id_bytes, self.documents, self.nameless, n, self.earlier = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        self.starts, at = Ascending.read(memoryview(data), HEADER.size)
        self.names, at = Ascending.read(memoryview(data), at)
        self.ids = np.frombuffer(data, f"<u{self.id_bytes}", n, at)

    def document(self, k: int) -> np.ndarray:
        """Token ids of the file's ``k``-th document."""
        start, end = self.starts.select(k, k + 2)
        return self.ids[start:end]


def pack(names: list[int | None], ids: list[np.ndarray], id_bytes: int) -> tuple[bytes, bytes]:
    """A file's bytes before and after the number of earlier ids; ``names`` ascend, None first."""
    starts = np.cumsum([0, *map(len, ids)])
    own = np.array([n for n in names if n is not None], np.int64)
    head = HEADER.pack(MAGIC, id_bytes, len(names), len(names) - len(own), starts[-1], 0)
    return head[:-8], b"".join([Ascending.of(starts).tobytes(), Ascending.of(own).tobytes(),
                                np.concatenate(ids).astype(f"<u{id_bytes}").tobytes()])


@lru_cache(maxsize=1)
def tokenizer(definition: str) -> Tokenizer:
    """Built once per worker; Spark's tasks share out the cores, so it takes one."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    found = Tokenizer.from_str(definition)
    found.encode_special_tokens = True
    return found


def text_parts(text: str) -> Iterator[str]:
    """A text in parts that encode on their own to the same ids."""
    at = 0
    while len(text) - at > PART_CHARS:
        cut = SAFE_CUT.search(text, at + PART_CHARS)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def encode_texts(words: Tokenizer, texts: list[str], end_id: int) -> list[np.ndarray]:
    """Token ids of each text, followed by the end id."""
    parts = [list(text_parts(t)) for t in texts]
    flat, found = [p for ps in parts for p in ps], []
    for rows in slices(np.array([len(p) + 1 for p in flat]), PART_CHARS):
        found += [np.array(e.ids, np.uint32) for e in words.encode_batch_fast(flat[rows], add_special_tokens=False)]
    each = iter(found)
    return [np.concatenate([*[next(each) for _ in ps], np.array([end_id], np.uint32)]) for ps in parts]


def parts_at_signs(definition: str) -> bool:
    """Whether a tokenizer parts texts by the byte-level rules that :func:`piece_starts` relies on."""
    rules = json.loads(definition)
    own = rules["pre_tokenizer"] or {}
    return (own.get("type") == "ByteLevel" and own.get("use_regex", True) and not own["add_prefix_space"] and not rules["normalizer"]
            and rules["model"].get("type") == "BPE" and not rules["model"].get("dropout") and all(t["special"] for t in rules["added_tokens"]))


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where to cut UTF-8 texts so that every piece encodes on its own to the same ids.

    That is before white space after any other character, and before an ASCII
    sign after a letter or digit.  Characters that may be white space
    themselves, by the first of their bytes, have no cut after them.
    """
    space, known = WHITE_SPACE[data], LETTERS_DIGITS[data]
    unsure = space.copy()
    unsure[1:] |= data[:-1] == 0xC2
    unsure[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    known[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # À to ÿ, but × and ÷
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & ~unsure[:-1] | VISIBLE_SIGNS[data[1:]] & known[:-1]
    cut[bounds[bounds < len(data)]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces."""

    def __init__(self, words: Tokenizer):
        self.words, self.known = words, {}
        self.line_end, = words.encode("\n", add_special_tokens=False).ids

    def encode(self, pieces: list[str]) -> Iterator[bytes]:
        for rows in slices(np.array([len(p) + 1 for p in pieces]), PART_CHARS):
            for found in self.words.encode_batch_fast(pieces[rows], add_special_tokens=False):
                yield np.array(found.ids, np.uint32).tobytes()

    def encode_lines(self, pieces: list[str]) -> Iterator[bytes]:
        """The same for plain pieces, which cost less as lines of one text."""
        for rows in slices(np.array([len(p) + 1 for p in pieces]), PART_CHARS):
            found, = self.words.encode_batch_fast(["\n".join(pieces[rows]) + "\n"], add_special_tokens=False)
            ids, at = np.array(found.ids, np.uint32), 0
            content = ids.tobytes()
            for end in (np.flatnonzero(ids == self.line_end) * 4).tolist():
                yield content[at:end]
                at = end + 4

    def ids_of(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of distinct pieces, four bytes each."""
        new, plain, other = [p for p in pieces if p not in self.known], {}, {}
        for piece in new:
            text = piece.decode()
            (plain if PLAIN.fullmatch(text) else other)[piece] = text
        fresh = dict(zip(plain, self.encode_lines(list(plain.values())), strict=True))
        fresh.update(zip(other, self.encode(list(other.values())), strict=True))
        found = [self.known.get(p) or fresh[p] for p in pieces]
        if len(self.known) + len(fresh) > KEPT_PIECES:
            self.known.clear()
        self.known.update((p, ids) for p, ids in fresh.items() if len(p) <= KEPT_BYTES)
        return found

    def texts(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Token ids of each text, followed by the end id."""
        for _, data, bounds in text_chunks(texts, CUT_BYTES):
            starts = piece_starts(data, bounds)
            offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
            pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
            ids = pa.array(self.ids_of(pieces.dictionary.to_pylist()), pa.large_binary()).take(pieces.indices)
            ends = np.append(0, np.cumsum(np.asarray(pa.compute.binary_length(ids)))) // 4
            content = np.frombuffer(ids.buffers()[2] or b"", np.uint32, ends[-1])
            of_text = ends[np.searchsorted(starts, bounds)]
            for start, end in zip(of_text, of_text[1:]):
                yield np.append(content[start:end], np.uint32(end_id))


@lru_cache(maxsize=1)
def piece_encoder(definition: str) -> PieceEncoder:
    """Built once per worker, which keeps its pieces from task to task."""
    return PieceEncoder(tokenizer(definition))


def encoded(definition: str, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
    """Token ids of each text, followed by the end id."""
    if parts_at_signs(definition):
        yield from piece_encoder(definition).texts(texts, end_id)
    else:
        for part in slices(np.asarray(pa.compute.binary_length(texts)), PART_CHARS):
            yield from encode_texts(tokenizer(definition), texts[part].to_pylist(), end_id)


def write_ids(docs: DataFrame, path: str, definition: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Encode all texts in the order of ``key`` and write their files to the new folder ``path``."""
    id_bytes = 2 if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else 4
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, ids, held, before = [], [], 0, 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in (before, held, *pack(names, ids, id_bytes))],
                                              names=["before", "n_ids", "head", "body"])

        for batch in batches:
            for name, own in zip(batch.column(0).to_pylist(), encoded(definition, batch.column(1), end_id)):
                if ids and held + len(own) > FILE_IDS:
                    yield packed()
                    names, ids, held, before = [], [], 0, before + held
                names.append(name)
                ids.append(own)
                held += len(own)
        if ids:
            yield packed()

    # Sorted texts are encoded and packed in one go; only packed files are stored before the earlier ids are known.
    order = "key", F.xxhash64("text")
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    files = with_earlier(marked(rows.mapInArrow(run, "before long, n_ids long, head binary, body binary"), "id_files"), F.col("n_ids"))
    # Eight hexadecimal bytes of a number, turned round, are its little-endian form.
    earlier = F.unhex(F.concat(*[F.substring(F.lpad(F.hex(F.col("earlier") + F.col("before")), 16, "0"), i, 2) for i in range(15, 0, -2)]))
    content = F.concat("head", earlier, "body").cast("string")  # a text file of one line takes any bytes
    files.select(content.alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` (ids of all documents before), ``n_ids`` and ``ids_crc32`` of every document of a folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = IdFile(content.as_py())
                starts = file.starts.select(0, file.documents + 1)
                ids = file.ids.astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, starts[1:])]
                names = [None] * file.nameless + file.names.select(0, file.names.count).tolist()
                yield pa.RecordBatch.from_arrays([
                    pa.array(names, pa.int64()), pa.array(starts[:-1] + file.earlier), pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                    names=["key", "start", "n_ids", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    return files.select("content").mapInArrow(run, "key long, start long, n_ids long, ids_crc32 long")


def read_definition(path: str | None = None) -> str:
    """A tokenizer file, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")


def document_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and read back where each lies."""
    path = run_folder(spark, "token_ids")
    write_ids(spark.read.parquet(f"{data_dir}/documents.parquet"), path, read_definition())
    return read_ids(spark, path).select(F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), "ids_crc32")
