"""Balanced shards by k-d tree partitioning.

The corpus is split recursively: each node is cut along its widest dimension
at the weighted median, until every leaf holds its share of the bytes.  The
medians come from histograms that all tasks fill together, refined twice, so
the driver only sees a fixed number of bins per node, whatever the input size.

The dimensions are functions of the text alone, so equal texts lie on one
point and stay in one shard.  Only a point heavier than ``heavy`` of the
target is spread, by ``doc_id``, because no balanced tree could hold it whole.

A null text counts as empty.  Repeated rows are shards' rows like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tallyspark.llm.staging import stage

_BINS = 1024
_ROWS_PER_SLOT_GROUP = 50_000


@dataclass
class _Node:
    """A cell of the tree that still has ``leaves`` shards to give; shards count from ``first``."""

    first: int
    leaves: int


def _cuts(points: DataFrame, nodes: list[_Node], dimensions: list[str]) -> dict[int, tuple[str, float]]:
    """Dimension and threshold that split each node's weight in proportion to its leaves."""
    spread = points.where(F.col("node").isin([n.first for n in nodes])).groupBy("node").agg(
        *[f(c).alias(f"{k}_{c}") for c in dimensions for k, f in (("lo", F.min), ("hi", F.max))]
    )
    ranges = {}
    for row in spread.collect():
        widest = max(dimensions, key=lambda c: row[f"hi_{c}"] - row[f"lo_{c}"])
        ranges[row["node"]] = (widest, row[f"lo_{widest}"], row[f"hi_{widest}"])
    share = {n.first: (n.leaves // 2) / n.leaves for n in nodes}
    below = dict.fromkeys(ranges, 0.0)
    total: dict[int, float] = {}
    schema = "node int, dimension string, low double, high double"
    for _ in range(3):
        spark = points.sparkSession
        rows = [(k, *v) for k, v in ranges.items() if v[1] < v[2]]
        if not rows:
            break
        value = F.expr("CASE dimension " + " ".join(f"WHEN '{c}' THEN `{c}`" for c in dimensions) + " END")
        place = F.floor((value - F.col("low")) / (F.col("high") - F.col("low")) * _BINS)
        binned = (
            points.join(F.broadcast(spark.createDataFrame(rows, schema)), "node")
            .withColumn("bin", F.least(place, F.lit(_BINS - 1)))
            .withColumn("bin", F.when(value < F.col("low"), -1).when(value > F.col("high"), _BINS).otherwise(F.col("bin")))
            .groupBy("node", "bin").agg(F.sum("size").alias("weight"))
        )
        weights: dict[int, list] = {}
        for row in binned.collect():
            weights.setdefault(row["node"], []).append((row["bin"], row["weight"]))
        for node, bins in weights.items():
            dimension, low, high = ranges[node]
            total.setdefault(node, sum(w for _, w in bins))
            goal, seen = share[node] * total[node], 0.0
            for at, weight in sorted(bins):
                if seen + weight >= goal and 0 <= at < _BINS:
                    width = (high - low) / _BINS
                    ranges[node] = (dimension, low + at * width, low + (at + 1) * width)
                    # The nearer edge of the bin is the better cut.
                    below[node] = low + (at + (seen + weight - goal <= goal - seen)) * width
                    break
                seen += weight
    return {node: (ranges[node][0], below[node]) for node in total}


def kd_shards(docs: DataFrame, shards: int, heavy: float = 0.02) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one, the balanced quantity; ``slot``
    numbers the rows of a shard from 0 without gaps.  ``heavy`` is the weight,
    as a share of one shard, above which a group of equal texts is spread.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    points = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    points = stage(points, "shard-points")
    total = points.agg(F.sum("size")).first()[0]
    if total is None:
        return _numbered(points.withColumn("shard", F.lit(0)))
    groups = points.groupBy("text_hash").agg(F.sum("size").alias("weight"))
    spread = groups.where(F.col("weight") > heavy * total / shards).select("text_hash", F.lit(True).alias("spread"))
    own = F.when(F.col("spread"), F.xxhash64("doc_id", "text_hash")).otherwise(F.col("text_hash"))
    # Both dimensions lie between 0 and 1: the text's length on a logarithmic scale, and its hash.
    points = (
        points.join(spread, "text_hash", "left")
        .withColumn("place", (own.cast("double") / F.lit(2.0**64) + 0.5))
        .withColumn("length", F.log2(F.col("size").cast("double")) / 32 + F.col("place") / 2**20)
        .withColumn("node", F.lit(0))
        .select("doc_id", "size", "text_crc32", "place", "length", "node")
    )
    points = stage(points, "shard-dimensions")
    nodes = [_Node(0, shards)]
    node = F.col("node")
    while any(n.leaves > 1 for n in nodes):
        open_nodes = [n for n in nodes if n.leaves > 1]
        cuts = _cuts(points, open_nodes, ["length", "place"])
        moved, rest = node, [n for n in nodes if n.leaves == 1]
        for n in open_nodes:
            left = n.leaves // 2
            rest += [_Node(n.first, left), _Node(n.first + left, n.leaves - left)]
            if n.first in cuts:
                dimension, at = cuts[n.first]
                moved = F.when((node == n.first) & (F.col(dimension) >= at), n.first + left).otherwise(moved)
        points = points.withColumn("node", moved)
        nodes = rest
    return _numbered(points.withColumnRenamed("node", "shard"))


def _numbered(points: DataFrame) -> DataFrame:
    """Gapless ``slot`` per shard: rows are numbered in small groups, then offset by the groups before."""
    groups = max(1, points.count() // _ROWS_PER_SLOT_GROUP)
    points = points.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(groups)))
    sizes = points.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return points.withColumn("_nth", inside).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast(T.IntegerType()).alias("shard"),
        (F.col("offset") + F.col("_nth") - 1).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return kd_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
