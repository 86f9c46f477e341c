"""Exact top-k search by inner product, as products of matrix tiles.

The searched vectors are dealt into shards and the queries into blocks.  Every
block meets every shard once: one matrix product gives all scores of such a
tile, and only each query's ``k`` best of it leave the task.  The lists of
neighbouring shards are then merged, level by level, until one is left.

Vectors hold whole numbers, so scores are exact.  Defined results for odd rows:

* rows with no id, no vector, an empty vector or a null component take no part;
* rows that repeat an id count once, with the smallest of their vectors;
* a query is compared with vectors of its own length only, and never with the
  row that has its id;
* components are held to +-2**20, so that every score fits in 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LARGEST = 1 << 20
# Numbers in a shard: few enough for a task's memory, and for many shards from few vectors.
SHARD_VALUES = (1 << 19, 1 << 22)
BLOCK_VALUES = 1 << 17
# Scores held at a time in one task.
SCORES = 1 << 22
# Lists merged into one at each level.
FAN_IN = 16

_PACKED = "part int, width int, ids binary, numbers binary"


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component; null if one is null, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _usable(rows: DataFrame) -> DataFrame:
    held = F.transform("vector", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x)).cast("int"))
    whole = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
    return whole.groupBy("vec_id").agg(F.min(held).alias("vector"))


def _pack(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` dealt evenly into ``parts`` matrices, or more where vectors differ in length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            ids, vectors = batch.column("vec_id").to_numpy(), batch.column("vector")
            widths = vectors.value_lengths().to_numpy()
            starts = np.cumsum(widths) - widths
            numbers = vectors.flatten().to_numpy()
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                found.setdefault(int(width), []).append((ids[at], numbers[starts[at, None] + np.arange(width)]))
        for width, pieces in found.items():
            ids = np.concatenate([p[0] for p in pieces])
            numbers = np.concatenate([p[1] for p in pieces]).astype(np.int32)
            order = np.argsort(ids)
            row = [TaskContext.get().partitionId()], [width], [ids[order].tobytes()], [numbers[order].tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                names=["part", "width", "ids", "numbers"],
            )

    return rows.repartition(parts).mapInArrow(pack, _PACKED)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products, in the narrowest type that holds them all."""
    bound = int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1]
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def best_of_tile(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple:
    """(row, column) of each row's ``k`` best scores, ties to the smaller column, without the query's own id."""
    own = np.searchsorted(ids, queries)
    own[own == len(ids)] = 0
    allowed = np.ones(scores.shape, dtype=bool)
    allowed[np.flatnonzero(ids[own] == queries), own[ids[own] == queries]] = False
    if scores.shape[1] <= k:
        return np.nonzero(allowed)
    lowest = -np.inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
    scores = np.where(allowed, scores, lowest)
    last = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k, None]
    above = scores > last
    ties = (scores == last) & allowed
    room = k - above.sum(axis=1, keepdims=True)
    crowded = np.flatnonzero(ties.sum(axis=1) > room[:, 0])
    ties[crowded] &= np.cumsum(ties[crowded], axis=1) <= room[crowded]
    return np.nonzero(above | ties)


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in range(batch.num_rows):
                value = {name: batch.column(name)[tile].as_py() for name in batch.schema.names}
                width = value["width"]
                queries, ids = (np.frombuffer(value[c], np.int64) for c in ("query_ids", "ids"))
                left, right = (np.frombuffer(value[c], np.int32).reshape(-1, width) for c in ("query_numbers", "numbers"))
                step = max(1, SCORES // len(ids))
                for at in range(0, len(queries), step):
                    some = queries[at : at + step]
                    scores = _product(left[at : at + step], right)
                    row, column = best_of_tile(some, ids, scores, k)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(some[row]),
                            pa.array(np.full(len(row), value["part"], np.int32)),
                            pa.array(ids[column]),
                            pa.array(scores[row, column].astype(np.int64)),
                        ],
                        names=["query_id", "part", "vec_id", "score"],
                    )

    return search


def top_k(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query.

    Both tables have ``vec_id`` (long) and ``vector`` (whole numbers); other
    columns are ignored.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; equal scores go to the smaller ``vec_id``.
    """
    queries, rows = _usable(queries), _usable(rows)
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    n_queries = queries.count()
    width = size.width or 1
    least, most = (max(1, v // width) for v in SHARD_VALUES)
    shards = max(1, -(-size.n // min(most, max(least, size.n // 64))))
    blocks = max(1, -(-n_queries // max(1, BLOCK_VALUES // width)))

    # Every block of queries is sent to every shard.
    packed = _pack(queries, blocks).select(
        "width",
        F.col("ids").alias("query_ids"),
        F.col("numbers").alias("query_numbers"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("part"),
    )
    tiles = _pack(rows, shards).join(packed, ["part", "width"])
    best = tiles.mapInArrow(_search(k), "query_id long, part int, vec_id long, score long")
    while True:
        best = best.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
        order = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        shards = -(-shards // FAN_IN)
        if shards == 1:
            return best.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(rows.where(F.col("vec_id") % 20 == 0), rows, 20)
