"""Groups of spelling variants: words that differ by one character from a far more frequent one.

Two words that differ by one edit are found by asymmetric chunks.  The shorter
word is cut into two disjoint chunks; an edit touches one and leaves the other,
which the longer word must hold at the same place, or one beside it.  Short
chunks are shared by very many words, so the touched half is cut into two chunks
again, of which one must survive too: three quarters of a word, by place, are
what the join compares.  Of the longer word's positional grams only those at
these places can match, so only those are sent.  Candidates are then verified.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.staging import stage

MIN_LENGTH = 7
MIN_COUNT = 2
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 10
# One in so many words of a document loses a character.
DROP_ONE_IN = 31

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Letters of Latin-1 text; its bytes C0 to FF are the characters of these numbers.
_WORD = re.compile(rb"[a-z\xc0-\xff]{%d,}" % MIN_LENGTH)
_OTHER = re.compile(rb"[^a-z\xc0-\xff]")
_PIECE = 1 << 20
_HELD_WORDS = 200_000


def _pieces(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces that end between words, so that long texts need little memory."""
    at = 0
    while at < len(data):
        end = _OTHER.search(data, at + _PIECE)
        end = end.start() if end else len(data)
        yield data[at:end]
        at = end


def _dropped(words: list[bytes], start: int) -> dict[bytes, bytes]:
    """The words that lose a character, with what is left; ``start`` is the checksum of the document's id."""
    out = {}
    for word in set(words):
        check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if check % DROP_ONE_IN == 0:
            at = check % len(word)
            out[word] = word[:at] + word[at + 1 :]
    return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def flush() -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        out = pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            start = zlib.crc32(f"{'' if doc_id.as_py() is None else doc_id}:".encode())
            for piece in _pieces((text.as_py() or "").encode("latin-1", "replace").translate(_LOWER)):
                words = _WORD.findall(piece)
                counts.update(words)
                dropped = _dropped(words, start)
                for word, n in Counter(filter(dropped.__contains__, words)).items():
                    counts[word] -= n
                    if len(dropped[word]) >= MIN_LENGTH:
                        counts[dropped[word]] += n
            if len(counts) > _HELD_WORDS:
                yield flush()
    if counts:
        yield flush()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: lower-cased letter runs of at least 7 characters that occur twice or more.

    So that every corpus has misspellings to group, a checksum of document id
    and word picks one in 31 words of a document, which lose one character.  A
    null text has no words; a null id counts as an empty one.
    """
    counts = docs.select("doc_id", "text").mapInArrow(_count_words, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _chunk_keys(extra: int) -> list[Column]:
    """For each quarter of a word ``extra`` characters shorter, a hash of what is left and right of it."""
    length = F.length("word") - extra
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return [
        F.struct(
            F.xxhash64(
                length, F.lit(i), F.substring("word", F.lit(1), cuts[i].cast("int")),
                F.substring("word", (cuts[i + 1] + 1 + extra).cast("int"), F.length("word")),
            ).alias("key"),
            F.lit(extra == 1).alias("longer"),
        )
        for i in range(4)
    ]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` one inserted, deleted or replaced character apart, in both directions.

    ``words`` has ``word`` (distinct, at least four characters) and ``n``.
    Returns ``word``, ``n``, ``near`` and ``near_n``.
    """
    chunks = words.select("word", "n", F.inline(F.array(*_chunk_keys(0)))).drop("longer")
    grams = words.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.inline(F.array(*_chunk_keys(0), *_chunk_keys(1)))
    )
    one_edit = F.levenshtein("word", "near", 1) == 1
    pairs = chunks.join(grams, "key").where((F.col("longer") | (F.col("word") < F.col("near"))) & one_edit)
    both = F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select("word", "n", "near", "near_n").distinct().select(F.inline(both))


def group_variants(words: DataFrame) -> DataFrame:
    """``words`` with the ``form`` each is a variant of, and the ``root`` that following forms leads to.

    The form is the most frequent near word (ties: the first in code-point
    order) if it is at least ten times as frequent as the word, else null.
    ``n_near`` counts the near words, ``form_n`` is the form's ``n``.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )
    found = stage(found, "word-forms")

    # Every step to a form multiplies n by ten, which bounds the steps; each join doubles those taken.
    roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    most = found.agg(F.max("n")).first()[0] or 1
    steps = 1
    while MIN_COUNT * FORM_RATIO ** (steps + 1) <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        steps *= 2
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    words = stage(count_words(docs), "word-counts")
    return group_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
