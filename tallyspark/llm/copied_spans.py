"""Removal of passages copied from earlier documents, by blocks cut by content.

Every document is cut into blocks by its own words: neighbouring windows
of 50 words that share their smallest 8-word gram form one block, so a passage
is cut alike wherever it appears, and an index on that gram (the anchor) leads
each block to all reference blocks it can overlap with, and to no others.

* A block that an earlier document holds whole is settled by grouping.
* Where a copied passage begins or ends, a block matches only in part.  Only
  these blocks are compared window by window, once per distinct content.

A word goes if it lies in a window of ``WINDOW`` words that also starts in a
document with a smaller ``doc_id``; the windows are those of the input.

Words are runs of characters other than ASCII white space.  A null text has no
words.  Rows that repeat a ``doc_id`` do not count as earlier than each other.
Windows are compared by two 64-bit hashes, of the anchor and of the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow import utf8
from tallyspark.llm.hashing import mix, sliding_min, window_hashes, word_hashes
from tallyspark.llm.staging import stage

WINDOW = 50
_GRAM = 8
_BLOCK_ROWS = 500_000


def _anchored(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each window of a text, and its anchor."""
    words = text.split()
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = word_hashes(words)
    return window_hashes(hashes, WINDOW), sliding_min(window_hashes(hashes, _GRAM), WINDOW - _GRAM + 1)


def _cut(anchors: np.ndarray) -> np.ndarray:
    """Where blocks start: at each change of anchor, and after WINDOW windows of a repetitive text."""
    if not len(anchors):
        return np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    run = np.repeat(first, np.diff(np.append(first, len(anchors))))
    return np.flatnonzero((np.arange(len(anchors)) - run) % WINDOW == 0)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text_key", "anchor", "content", "start", "n"]

    def batch_of(parts: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], names)

    parts, rows = [], 0
    for batch in batches:
        ids, keys = batch.column("doc_id").to_numpy(False), batch.column("text_key").to_numpy(False)
        for doc_id, key, text in zip(ids, keys, utf8(batch.column("text"))):
            windows, anchors = _anchored(text)
            if not len(windows):
                continue
            start = _cut(anchors)
            n = np.diff(np.append(start, len(anchors)))
            # A block is no longer than two windows, so its first and last one cover all its words.
            content = mix(windows[start] + mix(windows[start + n - 1]) * np.uint64(3) + n.astype(np.uint64))
            parts.append((
                np.full(len(start), doc_id, np.int64), np.full(len(start), key, np.int64),
                anchors[start].view(np.int64), content.view(np.int64), start.astype(np.int32), n.astype(np.int32),
            ))
            rows += len(start)
            if rows >= _BLOCK_ROWS:
                yield batch_of(parts)
                parts, rows = [], 0
    if parts:
        yield batch_of(parts)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the wanted blocks: block identity, offset in the block and hash."""
    for batch in batches:
        out = []
        for text, doc_id, blocks in zip(utf8(batch.column("text")), batch.column("doc_id").to_pylist(), batch.column("blocks")):
            windows, _ = _anchored(text)
            held = blocks.values.flatten()
            anchor, content, start, n = (x.to_numpy(False) for x in held)
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            out.append((
                np.repeat(anchor, n), np.repeat(content, n), windows[np.repeat(start, n) + offset].view(np.int64),
                offset.astype(np.int32), np.full(len(offset), doc_id, np.int64),
            ))
            if sum(len(x[0]) for x in out) >= _BLOCK_ROWS:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*out)], ["anchor", "content", "window", "offset", "doc_id"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*out)], ["anchor", "content", "window", "offset", "doc_id"])


def copied_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, spans``: word ranges (end exclusive) copied from earlier documents.

    ``docs`` has a bigint ``doc_id`` and ``text``; ``text_key`` is ``xxhash64(text)``.
    """
    texts = docs.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    blocks = stage(
        texts.mapInArrow(_blocks, "doc_id bigint, text_key bigint, anchor bigint, content bigint, start int, n int"),
        "text-blocks",
    )
    identity = ["anchor", "content", "n"]
    first = blocks.groupBy(identity).agg(F.min(F.struct("doc_id", "text_key", "start")).alias("first"))
    first = stage(first.select(*identity, "first.*"), "reference-blocks")

    # Anchors with several contents: the blocks that may match in part.
    several = first.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1").select("anchor")
    wanted = first.join(several, "anchor", "left_semi").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("anchor", "content", "start", "n")).alias("blocks")
    )
    windows = texts.join(wanted, ["doc_id", "text_key"]).select("doc_id", "text", "blocks").mapInArrow(
        _windows, "anchor bigint, content bigint, window bigint, offset int, doc_id bigint"
    )
    windows = stage(windows, "boundary-windows")
    earliest = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    partly = (
        windows.join(earliest.where("earliest < latest"), ["anchor", "window"]).where("earliest < doc_id")
        .groupBy("anchor", "content").agg(F.collect_set("offset").alias("offsets"))
    )

    # Whole blocks from earlier documents, and the matching windows of first occurrences.
    source = first.select(*identity, F.col("doc_id").alias("source")).join(partly, ["anchor", "content"], "left")
    held = blocks.join(source, identity).where((F.col("source") < F.col("doc_id")) | F.col("offsets").isNotNull())
    whole = F.array(F.struct(F.col("start").alias("start"), (F.col("start") + F.col("n") + WINDOW - 1).alias("end")))
    parts = F.transform("offsets", lambda o: F.struct((F.col("start") + o).alias("start"), (F.col("start") + o + WINDOW).alias("end")))
    return (
        held.select("doc_id", "text_key", F.when(F.col("source") < F.col("doc_id"), whole).otherwise(parts).alias("spans"))
        .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(utf8(batch.column("text")), batch.column("spans")):
            words = text.split()
            counts.append(len(words))
            if spans.is_valid:
                start, end = (x.to_numpy(False) for x in spans.values.flatten())
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, end, -1)
                stays = np.cumsum(edge)[:-1] == 0
                words = [words[i] for i in np.flatnonzero(stays)]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_copied(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` (the words that stay, joined by blanks) of every row."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    joined = keyed.join(copied_spans(docs), ["doc_id", "text_key"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_keep, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages copied from earlier ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_copied(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
