"""Exact vector search against a plain sort of all products."""

import random

from pyspark.sql import functions as F

from tallyspark.llm import vector_search

SCHEMA = "vec_id long, vector array<long>, score string, part string"


def best(rows: dict, query: int, k: int) -> list:
    scores = [(-sum(a * b for a, b in zip(v, rows[query])), i) for i, v in rows.items() if i != query and len(v) == len(rows[query])]
    return [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]


def test_best_rows_of_every_query(spark, monkeypatch):
    # Tiny shards and blocks, so that lists of many tiles are merged on two levels.
    monkeypatch.setattr(vector_search, "SHARD_VALUES", (40, 60))
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 30)
    rng = random.Random(1)
    vectors = {i: [rng.randint(-3, 3) for _ in range(4)] for i in range(400)}
    vectors |= {i: [3, 3, 3, 3] for i in range(400, 480)}
    vectors |= {500: [1 << 19, -5, 0, 1], 501: [1 << 19, 7, 1, 0], 502: [1, 2], 503: [2, -1], 504: [9]}
    odd = [(600, None), (601, []), (602, [1, None, 1, 1]), (None, [1, 1, 1, 1]), (0, [4, 4, 4, 4])]
    rows = spark.createDataFrame([(i, v, "x", "y") for i, v in [*vectors.items(), *odd]], SCHEMA)
    vectors[0] = min(vectors[0], [4, 4, 4, 4])
    queries = rows.where("vec_id % 20 = 0 or vec_id > 499")
    got = sorted(tuple(r) for r in vector_search.top_k(queries, rows, 7).collect())
    assert got == [x for i in sorted(vectors) if i % 20 == 0 or i > 499 for x in best(vectors, i, 7)]
    assert vector_search.top_k(queries, rows.where("false")).count() == 0
    assert vector_search.top_k(rows.where("false"), rows).count() == 0


def test_components_become_whole_numbers(spark):
    rows = [([0.5, -0.01],), ([float("nan"), 1.0],), ([float("-inf")],), ([None, 1.0],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>").select(vector_search.whole_numbers(F.col("v")))
    assert [r[0] for r in df.collect()] == [[32, -1], None, None, None, None, []]
