"""Removal of lines that nearly repeat an earlier line: an exact set-similarity join.

A line is the set of its words.  It goes if an earlier line (in order of
``doc_id`` and place, as the input has them) has a Jaccard similarity of 0.8 or
more with it.  The join leaves out only pairs that cannot be similar enough:

* Prefix filter: with the words of each line ordered from rare to common, two
  similar lines share one of their first few words.  Rarity comes from word
  counts over the whole corpus, kept in ``2 ** COUNTER_BITS`` shared counters.
* Length and positional filters bound the overlap by the lines' sizes and the
  places of the shared word; a 128-bit parity signature bounds it as well.
* Each line needs one similar earlier line only.  Of its nearest ``NEAREST``
  candidates under each word, the one with the closest signature is verified
  first; the others, and then those further away, only for undecided lines.

Lines of up to three different words are similar only to lines of the same
words, which are found by grouping.  Blank lines stay.  A null text has no lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow import lists, utf8
from tallyspark.llm.hashing import hashed_words, mix
from tallyspark.llm.staging import stage

SIMILARITY = 0.8
COUNTER_BITS = 18
NEAREST = 2
_GROUP_ROWS = 200_000
_PIECE_BYTES = 1 << 18
_WORD_BITS = 42


def _pieces(texts: Iterator[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """Row, number of the first line and bytes of every text; long ones are cut between lines."""
    for row, text in enumerate(texts):
        start = line = 0
        while len(text) - start > _PIECE_BYTES:
            cut = text.find(b"\n", start + _PIECE_BYTES // 2)
            if cut < 0:
                break
            yield row, line, text[start:cut]
            line += text.count(b"\n", start, cut) + 1
            start = cut + 1
        yield row, line, text[start:] if start else text


def _line_words(texts: Iterator[bytes], ranks: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, place and number of different words of each line that is not blank, and the words of all these lines.

    Words are 42-bit hashes in ascending order within a line.  The upper
    ``COUNTER_BITS`` are the word's counter, or the counter's rank in ``ranks``.
    """
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for piece in _pieces(texts):
        held.append(piece)
        size += len(piece[2]) + 1
        if size >= _PIECE_BYTES:
            yield _hashed_lines(held, ranks)
            held, size = [], 0
    if held:
        yield _hashed_lines(held, ranks)


def _hashed_lines(pieces: list[tuple[int, int, bytes]], ranks: np.ndarray | None) -> tuple[np.ndarray, ...]:
    rows, firsts, parts = zip(*pieces)
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    starts, hashes = hashed_words(data)
    if ranks is not None:
        hashes = ranks[_counter(hashes)] << np.uint64(64 - COUNTER_BITS) | hashes & np.uint64((1 << 64 - COUNTER_BITS) - 1)
    ends = np.flatnonzero(data == 10)
    # A piece has fewer than 2 ** 22 lines, so a line's number and a word fit into one integer to sort by.
    both = np.searchsorted(ends, starts).astype(np.uint64) << np.uint64(_WORD_BITS) | hashes >> np.uint64(64 - _WORD_BITS)
    both.sort()
    both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
    line = (both >> np.uint64(_WORD_BITS)).astype(np.int64)
    at = np.flatnonzero(np.append(True, line[1:] != line[:-1])[: len(line)])
    sizes, line = np.diff(np.append(at, len(line))), line[at]
    begins = np.cumsum([0] + [len(part) + 1 for part in parts[:-1]])
    first_line = np.searchsorted(ends, begins)
    piece = np.searchsorted(first_line, line, "right") - 1
    return np.array(rows)[piece], np.array(firsts)[piece] + line - first_line[piece], sizes, both & np.uint64((1 << _WORD_BITS) - 1)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _counter_ranks(texts: DataFrame) -> np.ndarray:
    """The rank of each counter by the number of lines that hold its words; a few rare words share each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for *_, words in _line_words(utf8(batch.column("text"))):
                total += np.bincount((words >> np.uint64(_WORD_BITS - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counts = texts.select("text").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    table = np.zeros(1 << COUNTER_BITS, np.int64)
    # At most one row per counter reaches the driver.
    held = counts.toPandas()
    table[held["counter"].to_numpy(np.int64)] = held["n"].to_numpy(np.int64)
    ranks = np.empty(len(table), np.uint64)
    ranks[np.argsort(table, kind="stable")] = np.arange(len(table), dtype=np.uint64)
    return ranks


def _signatures(texts: DataFrame, ranks: np.ndarray) -> DataFrame:
    """One row per line: its set's hash and size, its rarest words and its parity signature."""
    shared = texts.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, places, size, words in _line_words(utf8(batch.column("text")), shared.value):
                if not len(rows):
                    continue
                starts = np.cumsum(size) - size
                keep = size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1
                prefix = words[np.arange(len(words)) - np.repeat(starts, size) < np.repeat(keep, size)]
                bit, upper = np.uint64(1) << (words & np.uint64(63)), (words & np.uint64(64)) != 0
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(at), batch.column("text_key").take(at), pa.array(places.astype(np.int32)),
                     pa.array(size.astype(np.int32)), pa.array(np.add.reduceat(mix(words), starts).view(np.int64)),
                     pa.array(np.bitwise_xor.reduceat(bit * ~upper, starts).view(np.int64)),
                     pa.array(np.bitwise_xor.reduceat(bit * upper, starts).view(np.int64)),
                     lists(np.append(0, np.cumsum(keep)), pa.array(prefix.astype(np.uint32).view(np.int32)))],
                    ["doc_id", "text_key", "line", "size", "content", "parity", "parity_2", "prefix"],
                )

    return texts.mapInArrow(
        run, "doc_id bigint, text_key bigint, line int, size int, content bigint, parity bigint, parity_2 bigint, prefix array<int>"
    )


def _pairs(nearest: int | None):
    """Candidate pairs under each word, at most ``nearest`` per line; ``more`` tells that some are left out."""

    def group(rows: list[np.ndarray]) -> pa.RecordBatch:
        word, doc, line, size, place, parity, parity_2, asks = rows
        rest = size - place
        held, left = [], np.zeros(len(word), np.int64)
        open_rows = np.flatnonzero(asks)
        lag = 1
        while len(open_rows):
            open_rows = open_rows[open_rows >= lag]
            open_rows = open_rows[word[open_rows] == word[open_rows - lag]]
            x, y = open_rows, open_rows - lag
            total = size[x] + size[y]
            fits = np.minimum(rest[x], rest[y]) >= SIMILARITY / (1 + SIMILARITY) * total - 1e-9
            x, y, total = x[fits], y[fits], total[fits]
            least = np.ceil(SIMILARITY / (1 + SIMILARITY) * total - 1e-9)
            apart = sum(np.bitwise_count((p[x] ^ p[y]).view(np.uint64)).astype(np.int32) for p in (parity, parity_2))
            fits = (apart <= total - 2 * least) & (np.minimum(size[x], size[y]) >= SIMILARITY * np.maximum(size[x], size[y]) - 1e-9)
            x, y, apart = x[fits], y[fits], apart[fits]
            left[x] += 1
            held.append((x, y, apart, left[x] == nearest if nearest else np.zeros(len(x), bool)))
            if nearest:
                open_rows = open_rows[left[open_rows] < nearest]
            lag += 1
        x, y, apart, more = (np.concatenate(c) for c in zip(*held)) if held else (np.zeros(0, np.int32),) * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (doc[x], line[x], doc[y], line[y], apart, more.astype(bool))],
            ["doc_id", "line", "other_doc", "other_line", "apart", "more"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[np.ndarray]] = []
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            kept.append(columns)
            if sum(len(k[0]) for k in kept) < _GROUP_ROWS or not len(columns[0]) or kept[0][0][0] == columns[0][-1]:
                continue
            rows = [np.concatenate(c) for c in zip(*kept)]
            whole = int(np.searchsorted(rows[0], rows[0][-1]))
            yield group([c[:whole] for c in rows])
            kept = [[c[whole:] for c in rows]]
        if kept:
            yield group([np.concatenate(c) for c in zip(*kept)])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wanted = batch.column("lines")
        owner = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(zero_copy_only=False))
        wanted = owner << 32 | wanted.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        for rows, places, size, words in _line_words(utf8(batch.column("text"))):
            chosen = np.isin(rows << 32 | places, wanted)
            words = (words[np.repeat(chosen, size)] >> np.uint64(_WORD_BITS - 32)).astype(np.uint32)
            offsets = np.append(0, np.cumsum(size[chosen] * 4)).astype(np.int32)
            sets = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(words)])
            docs = batch.column("doc_id").take(pa.array(rows[chosen]))
            yield pa.RecordBatch.from_arrays([docs, pa.array(places[chosen].astype(np.int32)), sets], ["doc_id", "line", "words"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keyed = [], []
        for name in ("words", "other_words"):
            sets = batch.column(name).to_pylist()
            sizes.append(np.fromiter(map(len, sets), np.int64, len(sets)) // 4)
            keyed.append(np.repeat(np.arange(len(sets)), sizes[-1]) << 32 | np.frombuffer(b"".join(sets), np.uint32).astype(np.int64))
        # Sorted together, a word of both lines of a pair stands twice.
        words = np.sort(np.concatenate(keyed))
        both = np.bincount(words[1:][words[1:] == words[:-1]] >> 32, minlength=batch.num_rows)
        near = both >= SIMILARITY * (sizes[0] + sizes[1] - both) - 1e-9
        yield batch.select(["doc_id", "line"]).filter(pa.array(near, pa.bool_()))


def _word_sets(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The words of every line in ``pairs`` as 32-bit hashes, staged.  Two words of a pair collide once in about 10 ** 8 pairs."""
    ends = pairs.select("doc_id", "line").union(pairs.select("other_doc", "other_line"))
    wanted = ends.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    sets = texts.join(wanted, "doc_id").select("doc_id", "text", "lines").mapInArrow(_sets, "doc_id bigint, line int, words binary")
    return stage(sets, "line-sets")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The lines (``doc_id, line``) of ``pairs`` that are similar to the other line."""
    sides = pairs.join(sets, ["doc_id", "line"]).join(sets.toDF("other_doc", "other_line", "other_words"), ["other_doc", "other_line"])
    return sides.select("doc_id", "line", "words", "other_words").mapInArrow(_similar, "doc_id bigint, line int").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, lines``: places (from 0) of the lines that repeat an earlier one.

    ``docs`` has a bigint ``doc_id`` and ``text``; ``text_key`` is ``xxhash64(text)``.
    """
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    lines = stage(_signatures(texts, _counter_ranks(texts)), "lines")
    first = lines.groupBy("content", "size").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), *[F.first(c).alias(c) for c in ("parity", "parity_2", "prefix")]
    )
    first = stage(first.select("content", "size", "first.*", "parity", "parity_2", "prefix"), "first-lines")

    # A set of n words shares at most n of n + 1 words with a different one of its size or more.
    comparable = first.where(F.col("size") >= SIMILARITY / (1 - SIMILARITY) - 1e-9)
    columns = ["word", "doc_id", "line", "size", "place", "parity", "parity_2", "asks"]
    pair_type = "doc_id bigint, line int, other_doc bigint, other_line int, apart int, more boolean"

    def entries(lines: DataFrame) -> DataFrame:
        return lines.select(F.posexplode("prefix").alias("place", "word"), "doc_id", "line", "size", "parity", "parity_2", "asks")

    def candidates(entries: DataFrame, nearest: int | None) -> DataFrame:
        dealt = entries.repartition("word").sortWithinPartitions("word", "doc_id", "line").select(columns)
        return dealt.mapInArrow(_pairs(nearest), pair_type)

    some = stage(candidates(entries(comparable.withColumn("asks", F.lit(True))), NEAREST), "line-pairs")
    sets = _word_sets(some, texts)
    # The candidate whose signature is closest settles most lines, so few pairs carry their words through a shuffle.
    closest = some.groupBy("doc_id", "line").agg(F.min(F.struct("apart", "other_doc", "other_line")).alias("other"))
    settled = stage(_verified(closest.select("doc_id", "line", "other.other_doc", "other.other_line"), sets), "settled-lines")
    others = some.select(*some.columns[:4]).distinct().join(settled, ["doc_id", "line"], "left_anti")
    found = stage(settled.union(_verified(others, sets)), "similar-lines")
    undecided = stage(
        some.where("more").select("doc_id", "line").distinct().join(found, ["doc_id", "line"], "left_anti"), "undecided-lines"
    )
    if not undecided.isEmpty():
        asking = comparable.join(undecided.withColumn("asks", F.lit(True)), ["doc_id", "line"], "left").withColumn("asks", F.coalesce("asks", F.lit(False)))
        # Written first, so that its size is known and a small one is joined before the lines are dealt by word.
        words = stage(entries(asking.where("asks")).select("word").distinct(), "undecided-words")
        rest = candidates(entries(asking).join(words, "word", "left_semi"), None).select(*some.columns[:4]).distinct()
        rest = stage(rest.join(some, some.columns[:4], "left_anti"), "other-pairs")
        found = stage(found.union(_verified(rest, _word_sets(rest, texts))), "all-similar-lines")
    gone = first.join(found.withColumn("gone", F.lit(True)), ["doc_id", "line"], "left").select(
        "content", "size", F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line"), "gone"
    )
    repeats = F.col("gone").isNotNull() | (F.col("doc_id") != F.col("first_doc")) | (F.col("line") != F.col("first_line"))
    return (
        lines.select("doc_id", "text_key", "line", "content", "size").join(gone, ["content", "size"]).where(repeats)
        .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("line")).alias("lines"))
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` without repeated lines, and their number as ``n_removed_lines``."""
    own = [c for c in docs.columns if c != "n_removed_lines"]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"))
    text = F.col("row.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("lines", i)), "\n")
    columns = {c: F.col("row")[c] for c in own} | {"text": F.when(F.col("lines").isNull(), text).otherwise(kept)}
    return rows.join(repeated_lines(docs), ["doc_id", "text_key"], "left").select(
        *[value.alias(c) for c, value in columns.items()],
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_removed_lines"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without repeated lines."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_removed_lines", "text")
