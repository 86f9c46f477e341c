"""What each filter of a chain removes, in every order the chain could run in.

A filter that runs late finds little left to remove, so its worth shows only
over all orders.  Every document is reduced to the set of filters it fails.
For one set and one order, the step that removes it is a min-plus product: the
minimum over the filters of (0 if failed, else infinity) + (the filter's step in
that order).  Adding up documents by that step gives every figure below.

Documents are only counted, per part and set of failed filters; the matrices
have one row per set and one column per order, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.staging import stage

WEIGHTS = ["docs", "good", "toxic"]
_NEVER = 1 << 20
_REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def removal_steps(failed: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step (from 0) at which each order removes each row of ``failed``; large if never.

    ``failed`` has a row per set and a column per filter, ``orders`` lists the
    filters of each order by step.
    """
    positions = np.argsort(orders, axis=1)
    return (np.where(failed, 0, _NEVER)[:, None, :] + positions[None]).min(axis=2)


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step.

    ``counts`` has ``part``, ``failed`` (bit ``i`` for ``filters[i]``) and the
    weights ``docs``, ``good`` and ``toxic``, at most one row per part and set.
    ``filters`` has one letter per filter.  ``redundant`` counts documents that
    fail the step's filter but went earlier, ``unique_fails`` those that fail no
    other filter, and ``shapley`` all removals by the filter over all orders.
    """
    orders = np.array(list(permutations(range(len(filters)))))
    names = ["".join(filters[f] for f in order) for order in orders]

    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, sets in (row for frame in frames for row in zip(frame["part"], frame["sets"])):
            mask = np.array([s["failed"] for s in sets])
            weight = np.array([[s[w] for w in WEIGHTS] for s in sets], dtype=np.int64)
            failed = (mask[:, None] >> np.arange(len(filters))) & 1 == 1
            steps = removal_steps(failed, orders)
            # Lost weight by order and step; the last column takes what is never removed.
            lost = np.zeros((len(orders), len(filters) + 1, len(WEIGHTS)), dtype=np.int64)
            np.add.at(lost, (np.arange(len(orders)), np.minimum(steps, len(filters))), weight[:, None])
            lost = lost[:, :-1]
            removed = lost[:, :, 0]
            fails = failed.T @ weight[:, 0]
            alone = (failed & (failed.sum(axis=1, keepdims=True) == 1)).T @ weight[:, 0]
            by_filter = np.zeros(len(filters), dtype=np.int64)
            np.add.at(by_filter, orders, removed)
            yield pd.DataFrame(
                {
                    "part": part,
                    "filter_order": np.repeat(names, len(filters)),
                    "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
                    "kept": (weight[:, 0].sum() - removed.cumsum(axis=1)).ravel(),
                    "removed": removed.ravel(),
                    "redundant": (fails[orders] - removed).ravel(),
                    "unique_fails": alone[orders].ravel(),
                    "good_lost": lost[:, :, 1].ravel(),
                    "toxic_lost": lost[:, :, 2].ravel(),
                    "shapley": by_filter[orders].ravel(),
                }
            )

    sets = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *WEIGHTS)).alias("sets"))
    return sets.mapInPandas(report, _REPORT)


def text_failures(text: Column) -> list[Column]:
    """Few words, few different words, many capitals, and symbols of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals > 5 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part (``source``) and set of failed filters A to E, with how many are labelled good or toxic.

    Filters A to D are ``text_failures``, E finds texts that an earlier document
    has.  A null text is empty, a null source is the part ``""``.  Documents
    without an id come after all others.  Of rows that share both text and id,
    one counts as the earlier.  A document is good or toxic if any row of
    ``labels`` says so.
    """
    text = F.coalesce("text", F.lit(""))
    failed = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(text_failures(text))), F.lit(0))
    marks = labels.where((F.col("quality") == 1) | (F.col("toxic") == 1)).groupBy("doc_id").agg(
        F.max((F.coalesce("quality", F.lit(0)) == 1).cast("long")).alias("good"),
        F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("long")).alias("toxic"),
    )
    judged = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failed.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    judged = stage(judged.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]), "judged-documents")

    # Count every text as a repeated one, then correct the first document of each text.
    repeated = 1 << 4
    every = judged.select("part", (F.col("failed") + repeated).alias("failed"), F.lit(1).alias("docs"), "good", "toxic")
    first = judged.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "part", "failed", "good", "toxic")).alias("d")
    )
    corrected = first.select(
        "d.part",
        F.inline(
            F.array(
                *[
                    F.struct((F.col("d.failed") + bit).alias("failed"), F.lit(sign).alias("docs"),
                             (sign * F.col("d.good")).alias("good"), (sign * F.col("d.toxic")).alias("toxic"))
                    for bit, sign in ((0, 1), (repeated, -1))
                ]
            )
        ),
    )
    sums = every.unionByName(corrected).groupBy("part", "failed").agg(*[F.sum(w).alias(w) for w in WEIGHTS])
    return sums.where("docs > 0")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of five filters over all ``documents``, by source."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return audit_orders(count_failures(docs, labels), "ABCDE")
