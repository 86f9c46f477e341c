"""Toxicity scores by weak supervision.

1. A bounded sample of labelled texts proposes voters: words and word beginnings
   that labelled toxic texts use far more often, and a few writing patterns.
2. A generative label model weighs the voters by their agreement alone: it
   estimates how often each one fires on toxic and on other texts, and discounts
   voters that fire together, since they repeat each other's evidence.
3. A linear classifier learns the model's posterior labels and scores every text;
   the sample's labels only place the score that counts as toxic.

A null text counts as empty; texts without any feature get the classifier's
base rate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WORD = re.compile(r"\w+")
_PREFIXES = (4, 5, 6)

# Writing patterns that vote beside the lexicon.
PATTERNS = {
    "pattern:shouting": re.compile(r"(?:\b[A-Z]{3,}\b\W+){4}"),
    "pattern:exclamations": re.compile(r"!{2,}"),
    "pattern:masked word": re.compile(r"\b\w+[*@#$]{2,}\w+\b"),
}


def text_features(text: str) -> set[str]:
    """Words in lower case and their beginnings (marked ``*``)."""
    words = set(_WORD.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in _PREFIXES))


@dataclass
class Scorer:
    """A linear classifier over the presence of features."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        words = set(_WORD.findall(text.lower()))
        get = self.weights.get
        held = [w for w in words if w in self.weights]
        total = self.bias + sum(map(get, held))
        for n in _PREFIXES:
            total += sum(get(p + "*", 0.0) for p in {w[:n] for w in words if len(w) >= n})
        for name, pattern in PATTERNS.items():
            if self.weights.get(name) and pattern.search(text):
                total += self.weights[name]
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def propose_voters(labelled: DataFrame, voters: int, min_rows: int) -> list[str]:
    """The features with the highest odds of a toxic label, counted over all of ``labelled``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("toxic")):
                features = text_features(text.as_py() or "")
                seen.update(features)
                if label.as_py() == 1:
                    toxic.update(features)
        yield pa.RecordBatch.from_pydict(
            {"feature": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64()),
             "n_toxic": pa.array([toxic[f] for f in seen], pa.int64())}
        )

    counts = labelled.select("text", "toxic").mapInArrow(count, "feature string, n bigint, n_toxic bigint")
    counts = counts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    odds = (F.col("n_toxic") + 0.5) / (F.col("n") - F.col("n_toxic") + 0.5)
    best = counts.where((F.col("n_toxic") >= min_rows) & (F.col("n_toxic") > 0.9 * F.col("n")))
    return [r[0] for r in best.orderBy(F.desc(F.log(odds) + F.log("n_toxic")), "feature").limit(voters).select("feature").collect()]


def label_model(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Posterior probability of the label per row, from a rows x voters matrix of fired votes.

    A voter that does not fire abstains; only a row where all abstain is a vote against the label.
    """
    silent = votes.sum(axis=1) == 0
    votes = np.hstack([votes, silent[:, None].astype(votes.dtype)])
    rows = len(votes)
    posterior = np.where(silent, prior / 10, 0.9)
    weight = np.ones(votes.shape[1])
    for step in range(rounds):
        yes = (votes.T @ posterior + 0.5) / (posterior.sum() + 1)
        no = (votes.T @ (1 - posterior) + 0.05) / ((1 - posterior).sum() + 1)
        if step % 10 == 5:
            # What two voters share beyond their common cause is repeated evidence.
            rest = votes - posterior[:, None] * yes - (1 - posterior)[:, None] * no
            scale = np.sqrt((rest**2).mean(axis=0)) + 1e-6
            alike = rest.T @ rest / rows / np.outer(scale, scale)
            weight = 1 / np.maximum(1, np.where(alike > 0.3, alike, 0).sum(axis=1))
        odds = np.log(prior / (1 - prior)) + votes @ (np.log(yes / no) * weight)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 0.1, steps: int = 25) -> np.ndarray:
    """Logistic regression on probabilities by Newton's method; the last weight is the bias."""
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + penalty * w
        curve = (x.T * np.maximum(p * (1 - p), 1e-4)) @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000, voters: int = 400, min_rows: int = 4) -> Scorer:
    """Train on at most ``sample`` labelled texts, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are left out.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    # At most ``sample`` pairs of numbers are broadcast.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    names = [*propose_voters(labelled, voters, min_rows), *PATTERNS]
    place = {name: i for i, name in enumerate(names)}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                held = [place[f] for f in text_features(text) if f in place]
                fired.append(held + [place[n] for n, p in PATTERNS.items() if p.search(text)])
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(fired, pa.list_(pa.int32()))], ["toxic", "fired"])

    rows = labelled.mapInArrow(vote, "toxic int, fired array<int>").collect()
    if not rows:
        return Scorer({}, -3.0)
    votes = np.zeros((len(rows), len(names)), dtype=np.float32)
    for i, row in enumerate(rows):
        votes[i, row["fired"]] = 1
    prior = float(np.clip(np.mean([r["toxic"] for r in rows]), 0.001, 0.5))
    used = votes.sum(axis=0) > 0
    lexicon = used.copy()
    lexicon[-len(PATTERNS):] &= _agrees(votes[:, -len(PATTERNS):], rows)
    posterior = label_model(votes[:, lexicon], prior)
    weights = fit_linear(votes[:, lexicon], posterior)
    toxic = np.array([r["toxic"] for r in rows]) == 1
    bias = float(weights[-1] - best_cut(votes[:, lexicon] @ weights[:-1] + weights[-1], toxic))
    return Scorer({str(n): float(w) for n, w in zip(np.array(names)[lexicon], weights)}, bias)


def best_cut(scores: np.ndarray, truth: np.ndarray) -> float:
    """The middle of the gap between two scores that best separates the labels (by F1)."""
    order = np.argsort(-scores, kind="stable")
    ranked, hits = scores[order], np.cumsum(truth[order])
    quality = 2 * hits / (np.arange(1, len(ranked) + 1) + max(hits[-1], 1))
    after = np.append(ranked[1:], ranked[-1] - 1)
    quality[ranked == after] = -1
    at = int(np.argmax(quality))
    return float((ranked[at] + after[at]) / 2)


def _agrees(votes: np.ndarray, rows: list) -> np.ndarray:
    """Patterns that fire mostly on toxic texts; the others would teach the model another topic."""
    toxic = np.array([r["toxic"] for r in rows])
    return (votes * toxic[:, None]).sum(axis=0) > 0.5 * votes.sum(axis=0)


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [scorer.score(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
