"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A document is a sequence of five-word shingles, each labelled with its number
of occurrence.  A sketch takes the ``PICKED`` smallest shingles under one hash
function and keeps them in text order, so it depends on edits and on order, not
only on which shingles there are.  Documents that share a sketch are candidates.

* Equal texts are collapsed first; only one of each takes part.
* Up to ``SMALL`` texts that share a sketch are all compared.  In larger groups
  all are compared with one of them, the hub, which links most of them.  Only
  texts still in different classes are compared further: with ``SMALL`` hubs, then
  ``GROWTH`` times as many, until the group is one class or all of it were hubs.
  So no two texts that share a sketch and could be linked stay apart untried.
* The join of members and hubs leaves out pairs that cannot be similar enough, by
  two exact bounds on their different shingles: the lengths, and the bits in which
  their parity signatures differ.
* A link counts if the alignment of the two shingle sequences within the band
  that the threshold allows matches enough shingles: matches divided by
  the different shingles of both, 0.8 or more.

Classes are the connected components of the links.  A pair right at the
threshold shares one of the sketches with a probability above 0.999.

Texts are compared in lower case without punctuation; those with fewer than
five words match only equal ones.  A null text counts as empty.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow import lists
from tallyspark.llm.components import connected_components
from tallyspark.llm.hashing import mix, window_hashes, word_hashes
from tallyspark.llm.plain import exact, plain
from tallyspark.llm.staging import stage

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 14
PICKED = 3
SMALL = 16
GROWTH = 256

_PARITY_WORDS = 16
_MATRIX = 1 << 20
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """Hashes of the five-word shingles in text order, repeated ones told apart by their number."""
    hashes = window_hashes(word_hashes(text.split()), WORDS)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.append(True, ranked[1:] != ranked[:-1]) if len(ranked) else np.zeros(0, bool)
    if not new.all():
        at = np.arange(len(ranked))
        nth = at - np.maximum.accumulate(np.where(new, at, 0))
        hashes = hashes.copy()
        hashes[order] = np.where(nth > 0, mix(ranked + nth.astype(np.uint64)), ranked)
    return hashes


def sketches(labelled: np.ndarray) -> np.ndarray:
    """One hash per hash function of the picked shingles in text order."""
    n = len(labelled)
    if n <= PICKED:
        picked = np.broadcast_to(labelled, (SKETCHES, n))
    else:
        step = max(1, _MATRIX // n)
        places = [
            np.argpartition((labelled ^ seeds) * seeds, PICKED, axis=1)[:, :PICKED]
            for seeds in (_SEEDS[i : i + step, None] for i in range(0, SKETCHES, step))
        ]
        picked = labelled[np.sort(np.concatenate(places), axis=1)]
    value = np.arange(SKETCHES, dtype=np.uint64)
    for shingle in picked.T:
        value = mix(value * np.uint64(31) + shingle)
    return value


def parity(labelled: np.ndarray) -> np.ndarray:
    """Whether the shingles that fall on each of 1,024 bits are odd in number, as 64-bit integers."""
    bits = 64 * _PARITY_WORDS
    counts = np.bincount((labelled & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles matched by the best alignment, as a share of all different ones."""
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    # A larger shift would leave too many shingles unmatched.
    band = int((1 - SIMILARITY) / SIMILARITY * min(len(a), len(b))) + 1
    near = np.abs(at - to) <= band
    to = to[near][np.argsort(at[near])]
    if (to[1:] > to[:-1]).all():
        matched = len(to)
    else:
        tails: list[int] = []
        for place in to.tolist():
            i = bisect_left(tails, place)
            tails[i : i + 1] = [place]
        matched = len(tails)
    return matched / max(len(a) + len(b) - matched, 1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes, parities, values, counts = [], [], [], [], [0]
        for text in batch.column("text"):
            data = plain(text.as_py() or "")
            # Texts without any letter are told apart by the text itself.
            key = exact(text.as_py() or "") or b"\0" + (text.as_py() or "").encode("utf-8", "surrogatepass")
            keys.append(hashlib.blake2b(key, digest_size=16).digest())
            labelled = shingles(data)
            sizes.append(len(labelled))
            parities.append(parity(labelled))
            if len(labelled):
                values.append(sketches(labelled))
            counts.append(counts[-1] + (SKETCHES if len(labelled) else 0))
        flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(parities, pa.list_(pa.int64())), lists(counts, pa.array(flat.view(np.int64)))],
            ["doc_id", "content", "size", "parity", "sketches"],
        )


def _shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = [shingles(plain(text.as_py() or "")).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(held, pa.binary())], ["id", "shingles"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [
            similarity(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)) >= SIMILARITY
            for a, b in zip(batch.column("left"), batch.column("right"))
        ]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(near, pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of ids whose texts are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    held = stage(texts.join(ids, "id", "left_semi").select("id", "text").mapInArrow(_shingle, "id bigint, shingles binary"), "shingles")
    sides = pairs.join(held.toDF("a", "left"), "a").join(held.toDF("b", "right"), "b")
    return sides.select("a", "b", "left", "right").mapInArrow(_verify, "a bigint, b bigint")


def _merged(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` with each class that ``found`` links hung on its best linked neighbour.

    Two such steps join nearly all of what belongs together; equal classes are always linked.
    """
    known = members.select("id", "class_id").distinct()
    ends = found.join(known.toDF("a", "u"), "a").join(known.toDF("b", "v"), "b").where("u != v").select("u", "v")
    ends = ends.union(ends.select("v", "u")).distinct()
    degrees = ends.groupBy("v").agg(F.count("*").alias("n"))
    own = degrees.select(F.col("v").alias("u"), "v", "n")
    best = ends.join(degrees, "v").select("u", "v", "n").union(own).groupBy("u").agg(F.max_by("v", F.struct("n", "v")).alias("best"))
    merged = members.join(best.withColumnRenamed("u", "class_id"), "class_id", "left")
    return merged.withColumn("class_id", F.coalesce("best", "class_id")).drop("best")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id``: the smallest ``doc_id`` of each document's class of near duplicates.

    ``docs`` has a bigint ``doc_id`` and ``text``.  Rows without a near duplicate are their own class;
    rows without a ``doc_id`` are not compared and have a null ``class_id``.
    """
    sketched = stage(
        docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
        .mapInArrow(_sketch, "doc_id bigint, content binary, size bigint, parity array<bigint>, sketches array<bigint>"), "sketches"
    )
    # One document stands for all with the same content.
    contents = sketched.groupBy("content").agg(F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("size", "parity", "sketches")])
    contents = stage(contents, "contents")
    members = contents.select("id", "size", "parity", F.posexplode("sketches").alias("nth", "sketch"))
    shared = members.groupBy("nth", "sketch").agg(F.count("*").alias("held")).where("held > 1")
    members = members.join(shared, ["nth", "sketch"])
    # A random place from 0 to the group's size: about n members have a place below n.
    chance = F.pmod(F.xxhash64("id", "nth"), F.lit(1 << 30)) / float(1 << 30)
    members = stage(members.withColumn("place", chance * F.col("held")), "shared-sketches").withColumn("class_id", F.col("id"))
    texts = docs.select(F.col("doc_id").alias("id"), "text")

    spark = docs.sparkSession
    links = tried = spark.createDataFrame([], "a bigint, b bigint")
    hub_columns = ["nth", "sketch", "id", "size", "parity", "class_id"]
    large = members.where(F.col("held") > SMALL)
    firsts = large.groupBy("nth", "sketch").agg(F.min_by(F.struct(*hub_columns[2:]), "place").alias("hub"))
    hubs = firsts.select("nth", "sketch", "hub.*").union(members.where(F.col("held") <= SMALL).select(hub_columns))
    done, reach = 0, SMALL
    while True:
        sides = members.join(hubs.toDF("nth", "sketch", "hub", "hub_size", "hub_parity", "hub_class"), ["nth", "sketch"])
        differ = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("hub_parity")[i])) for i in range(_PARITY_WORDS))
        differ = F.greatest(differ, F.abs(F.col("size") - F.col("hub_size")))
        fits = differ <= (F.col("size") + F.col("hub_size")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
        pairs = sides.where((F.col("class_id") != F.col("hub_class")) & fits).select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        pairs = stage(pairs.distinct().join(tried, ["a", "b"], "left_anti"), "candidates")
        found = stage(_verified(pairs, texts), "verified")
        tried = tried.union(pairs)
        if not found.isEmpty():
            links = links.union(found)
            # A table between the two steps: each refers to its input many times.
            for _ in range(2):
                members = stage(_merged(members, found), "members")
        split = members.where(F.col("held") > max(done, SMALL)).groupBy("nth", "sketch").agg(
            F.min("class_id").alias("low"), F.max("class_id").alias("high")
        ).where("low < high")
        hubs = members.where((F.col("place") >= done) & (F.col("place") < reach)).join(split, ["nth", "sketch"], "left_semi")
        hubs = stage(hubs.select(hub_columns), "hubs")
        if hubs.isEmpty() and split.isEmpty():
            break
        done, reach = reach, reach * GROWTH
    known = contents.select("content", "id").join(connected_components(links), "id", "left")
    known = known.select("content", F.coalesce("class_id", "id").alias("class_id"))
    unnamed = docs.where(F.col("doc_id").isNull()).select("doc_id", F.lit(None).cast("bigint").alias("class_id"))
    return sketched.select("doc_id", "content").join(known, "content").select("doc_id", "class_id").union(unnamed)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that come first in their class; rows without a ``doc_id`` stay as well."""
    later = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
