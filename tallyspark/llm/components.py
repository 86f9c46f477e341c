"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``id, class_id`` (the class's smallest id) of every id in ``links`` (bigint ``a`` and ``b``).

    Alternates two steps that re-hang each id's neighbours on its smallest one:
    first the larger neighbours, then the smaller ones.  Classes become stars in
    a number of rounds that grows with the logarithm of their size.  Nothing but
    a checksum per round reaches the driver.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, seen = stage(edges, "links"), None
    while True:
        check = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if check == seen:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("class_id")).union(
                edges.select("v", "v").distinct()
            )
        seen = check
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        edges = small.select("v", "m").union(small.select("u", "m")).toDF("u", "v").where("u != v").distinct()
        edges = stage(edges, "links")
