"""Byte-level BPE encoding and decoding of a whole corpus.

Most of a corpus repeats the same words, so each different word is encoded once:

1. Documents are read in blocks.  A block's text becomes word numbers in its
   own dictionary, and the dictionary is dealt out by a hash of the word.
2. Each share of the words is gathered from all blocks; every distinct word is
   encoded once, and the ids go back to the blocks that asked.
3. Each block puts the ids in place by word number.

What is shuffled is dictionaries and compressed word numbers, not text.

A word here is what stands between two blanks, with the blank before it.  The
split pattern never joins characters across such a place, unless white space
surrounds the blank; texts with such a place are split by the pattern itself.

A null text counts as empty and has no ids.  The tokenizer's rank file and
split pattern are parameters; special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.arrow import lists

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 24_000_000

_PIECES = regex.compile(PATTERN)
_WIDE_SPACE = regex.compile(r"\s (?:\s|\Z)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def split_words(text: str) -> list[str]:
    """Parts of a text that can be encoded separately."""
    if _WIDE_SPACE.search(text):
        return _PIECES.findall(text)
    first, *rest = text.split(" ")
    return ([first] if first else []) + [" " + word for word in rest]


def _pack(numbers: np.ndarray) -> bytes:
    """Little integers compress best with equal bytes side by side."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes(), 3)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _pack_words(words: list[bytes]) -> bytes:
    return _frame(_pack(np.fromiter(map(len, words), np.uint32, len(words))), zstandard.compress(b"".join(words), 3))


def _unpack_words(data: bytes) -> list[bytes]:
    sizes, joined = _unframe(data)
    joined, ends = zstandard.decompress(joined), np.cumsum(_unpack(sizes)).tolist()
    return [joined[a:b] for a, b in zip([0, *ends], ends)]


def _frame(first: bytes, second: bytes) -> bytes:
    return len(first).to_bytes(8, "little") + first + second


def _unframe(data: bytes) -> tuple[bytes, bytes]:
    size = int.from_bytes(data[:8], "little")
    return data[8 : 8 + size], data[8 + size :]


def _blocks(shares: int, texts: bool):
    """Blocks of documents as numbers of their words (``texts``), or else each block's words by share.

    Both come from the same documents in two readings.  A block's name holds a
    checksum of its words in order, so that readings that differ don't fit.
    """

    def rows_of(block: str, ids: list, numbers: list, words: dict[str, int]) -> pa.RecordBatch:
        encoded = [word.encode("utf-8", "surrogatepass") for word in words]
        parts = np.fromiter(map(xxhash.xxh32_intdigest, encoded), np.uint32, len(encoded)) % np.uint32(shares)
        block = f"{block}-{xxhash.xxh64_hexdigest(parts.tobytes())}-{xxhash.xxh64_hexdigest(b' '.join(encoded))}"
        if texts:
            counts = np.array([len(n) for n in numbers])
            # Numbers stay in order of first use: frequent words have small ones, which compress well.
            content = _frame(_pack(counts), _frame(_pack(parts), _pack(np.concatenate(numbers))))
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([content], pa.binary())], ["block", "doc_ids", "content"]
            )
        share = [[] for _ in range(shares)]
        for part, word in zip(parts.tolist(), encoded):
            share[part].append(word)
        sent = [(i, _pack_words(s)) for i, s in enumerate(share) if s]
        return pa.RecordBatch.from_arrays(
            [pa.array([block] * len(sent), pa.string()), pa.array([i for i, _ in sent], pa.int32()), pa.array([p for _, p in sent], pa.binary())],
            ["block", "share", "content"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth = TaskContext.get().partitionId(), 0
        ids, numbers, words, held = [], [], {}, 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                ids.append(doc_id)
                numbers.append(np.array([words.setdefault(w, len(words)) for w in split_words(text)], np.uint32))
                held += len(text)
                if held >= BLOCK_CHARS:
                    yield rows_of(f"{part}-{nth}", ids, numbers, words)
                    ids, numbers, words, held, nth = [], [], {}, 0, nth + 1
        if ids:
            yield rows_of(f"{part}-{nth}", ids, numbers, words)

    return run


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, token_ids`` of every row of ``docs`` (bigint ``doc_id``, ``text``).

    ``ranks`` is the path of the tokenizer's rank file, readable on all executors.
    ``docs`` is read twice instead of being kept on disk in between.  It must give
    the same rows in the same order both times, as stored tables do; write the
    result of a shuffle to a table first.  If the readings differ, the job fails.
    """
    spark = docs.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text")
    texts = rows.mapInArrow(_blocks(shares, True), "block string, doc_ids array<bigint>, content binary")
    words = rows.mapInArrow(_blocks(shares, False), "block string, share int, content binary")

    def encode_share(table: pa.Table) -> pa.Table:
        """The ids of one share's words, each distinct word encoded once."""
        encoding, known, out = _encoding(ranks), {}, []
        for content in table.column("content"):
            ids, sizes = [], []
            for word in _unpack_words(content.as_py()):
                held = known.get(word)
                if held is None:
                    held = known[word] = np.array(encoding.encode_ordinary(word.decode("utf-8", "surrogatepass")), np.uint16 if encoding.n_vocab < 65536 else np.uint32)
                ids.append(held)
                sizes.append(len(held))
            out.append(_frame(_pack(np.array(sizes)), _pack(np.concatenate(ids))))
        return pa.table([table.column("block"), table.column("share"), pa.array(out, pa.binary())], ["block", "share", "ids"])

    encoded = words.groupBy("share").applyInArrow(encode_share, "block string, share int, ids binary")

    def assemble(numbers: pa.Table, words: pa.Table) -> Iterator[pa.RecordBatch]:
        """A block's documents with the ids of their words in place."""
        if not numbers.num_rows:
            raise ValueError("the documents changed between two readings; write them to a table first")
        words = words.sort_by("share")
        parts = [_unframe(ids.as_py()) for ids in words.column("ids")]
        sizes = np.concatenate([_unpack(s) for s, _ in parts]).astype(np.int64) if parts else np.zeros(0, np.int64)
        ids = np.concatenate([_unpack(i) for _, i in parts]) if parts else np.zeros(0, np.uint32)
        counts, rest = _unframe(numbers.column("content")[0].as_py())
        counts, (shares, used) = _unpack(counts), map(_unpack, _unframe(rest))
        if len(shares) != len(sizes):
            raise ValueError("the documents changed between two readings; write them to a table first")
        # The ids came back share by share; put their places in the order of the word numbers.
        came = np.argsort(shares, kind="stable")
        starts, own = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        starts[came], own[came] = np.cumsum(sizes) - sizes, sizes
        sizes = own
        doc_ids = numbers.column("doc_ids")[0].values
        ends = np.cumsum(counts.astype(np.int64))
        for first in range(0, len(counts), 500):
            last = min(first + 500, len(counts))
            held = used[(ends[first - 1] if first else 0) : ends[last - 1]]
            n = sizes[held]
            before = np.concatenate(([0], np.cumsum(n)))
            place = np.repeat(starts[held] - before[:-1], n) + np.arange(before[-1])
            offsets = before[np.concatenate(([0], np.cumsum(counts[first:last].astype(np.int64))))]
            yield pa.RecordBatch.from_arrays(
                [doc_ids.slice(first, last - first), lists(offsets, pa.array(ids[place].astype(np.int32)))], ["doc_id", "token_ids"]
            )

    def assembled(numbers: pa.Table, words: pa.Table) -> pa.Table:
        return pa.Table.from_batches(assemble(numbers, words))

    return texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(assembled, "doc_id bigint, token_ids array<int>")


class _Decoder:
    """Looks up the bytes of many ids at once; the table is as large as the vocabulary."""

    def __init__(self, ranks: str):
        table = {rank: token for token, rank in read_ranks(ranks).items()}
        self.known = pa.array([table.get(i, b"") for i in range(max(table) + 1)], pa.large_binary())

    def __call__(self, ids: pa.Array) -> list[bytes]:
        """The decoded bytes of each row of a list column."""
        pieces = self.known.take(ids.flatten())
        if not len(pieces):
            return [b""] * len(ids)
        at = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1, pieces.offset * 8)
        data = pieces.buffers()[2].to_pybytes()
        cuts = at[np.concatenate(([0], np.cumsum(np.array(ids.value_lengths().fill_null(0), np.int64))))]
        return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def decode(tokens: DataFrame, ranks: str) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes of its ``token_ids``."""
    fields = [f for f in tokens.schema.fields if f.name != "decoded"]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(ranks)
        for batch in _slices(batches):
            decoded = pa.array(decoder(batch.column("token_ids")), pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), decoded], [*names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return tokens.select(*[f"`{n}`" for n in names]).mapInArrow(run, f"{schema}, decoded binary")


def digests(tokens: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_tokens`` and SHA-256 of the ids (little-endian, four bytes each) and of the decoded bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(ranks)
        for batch in _slices(batches):
            ids = [np.asarray(row.values, "<u4").tobytes() for row in batch.column("token_ids")]
            decoded = decoder(batch.column("token_ids"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 *(pa.array([hashlib.sha256(x).hexdigest() for x in c]) for c in (ids, decoded))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return tokens.select("doc_id", "token_ids").mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of their decoded bytes.

    ``ranks`` defaults to the multilingual rank file in the folder ``TOKENIZER_DIR``.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return digests(encode(spark.read.parquet(f"{folder}/documents.parquet"), ranks), ranks)
