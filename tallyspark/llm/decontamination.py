"""Finds benchmark passages in documents, with small edits, by the q-gram lemma.

A passage of ``n`` characters with at most ``k`` edits still shares at least
``n - q + 1 - q * k`` of its q-grams with the original, all on nearby diagonals
(place in the document minus place in the item).  Shared q-grams are therefore
counted in overlapping diagonal bands; only bands that reach the bound are
aligned, within the band, to count the edits.

The benchmark is a stated, small set of texts: each pass over the documents
takes an index of at most ``BLOCK_CHARS`` of it along, and a larger benchmark
takes more passes.  Texts are compared in lower case without punctuation.
Items shorter than ``MIN_CHARS`` share too few q-grams to allow for edits: they
match where a document has exactly their words in a row.  Null and empty texts
match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hashing import window_hashes, word_hashes
from tallyspark.llm.plain import exact, plain

Q = 8
EDIT_RATE = 0.1
MIN_CHARS = 24
BLOCK_CHARS = 4_000_000
_TABLE_BITS = 22


def _grams(data: bytes) -> np.ndarray:
    """The q-gram that starts at each character, as one integer."""
    n = len(data) - Q + 1
    return np.ndarray((n,), "<u8", data, 0, (1,)) if n > 0 else np.zeros(0, "<u8")


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


class GramIndex:
    """Where each q-gram of the items occurs."""

    form = staticmethod(plain)

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = items
        sizes = np.array([len(text) for _, text in items])
        self.budget = np.minimum((sizes * EDIT_RATE).astype(int), (sizes - Q) // Q)
        self.least = sizes - Q + 1 - Q * self.budget
        self.width = 2 * (2 * self.budget + 1)
        grams = np.concatenate([_grams(text) for _, text in items])
        item = np.repeat(np.arange(len(items)), sizes - Q + 1)
        place = np.concatenate([np.arange(n - Q + 1) for n in sizes])
        order = np.argsort(grams, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(grams)))
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[_slot(self.grams)] = True

    def candidates(self, data: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
        """Items, diagonals (where the item would start) and places of the shared q-grams, if they are enough."""
        grams = _grams(data)
        at = np.flatnonzero(self.table[_slot(grams)])
        if len(at) < self.least.min():
            return
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        count = self.count[found]
        entry = np.repeat(self.first[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, place, at = self.item[entry], self.place[entry], np.repeat(at, count)
        start = at - place + (1 << 20)
        half = self.width[item] // 2
        # Bands overlap by half, so the diagonals of one match lie together in some band.
        band = start // half
        key = item.astype(np.int64) << 40 | band
        order = np.argsort(key)
        key, place, at = key[order], place[order], at[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        keys, last = key[first], np.append(first[1:], len(key))
        last = np.where(np.append(keys[1:] == keys[:-1] + 1, False), np.append(last[1:], 0), last)
        for n in np.flatnonzero(last - first >= self.least[keys >> 40]):
            i, b, held = int(keys[n] >> 40), int(keys[n] & ((1 << 40) - 1)), slice(first[n], last[n])
            # A q-gram that repeats counts once in the item and once in the document.
            if min(len(set(place[held].tolist())), len(set(at[held].tolist()))) >= self.least[i]:
                yield i, b * int(self.width[i] // 2) - (1 << 20), at[held]

    def search(self, texts: list[bytes]) -> dict[tuple[int, int], int]:
        """The fewest edits of each (text, item) found; the texts are scanned joined, which saves calls."""
        starts = np.cumsum([0] + [len(t) + Q for t in texts[:-1]])
        best: dict[tuple[int, int], int] = {}
        for item, start, places in self.candidates((b"\0" * Q).join(texts)):
            for row in np.unique(np.searchsorted(starts, places, "right") - 1):
                found = self.edits(texts[row], item, start - int(starts[row]))
                if found is not None:
                    best[int(row), item] = min(found, best.get((int(row), item), found))
        return best

    def edits(self, data: bytes, item: int, start: int) -> int | None:
        """The fewest edits that turn the item into a part of ``data`` within the band, if in budget."""
        text, budget = self.items[item][1], int(self.budget[item])
        # Edited ends share no q-gram, so the alignment may leave the band by the budget.
        start, width = start - budget, int(self.width[item]) + 2 * budget
        if text in data[max(0, start) : start + width + len(text) + budget]:
            return 0
        part = np.frombuffer(data, np.uint8)
        lane = np.arange(width + 1)
        cost = np.zeros(width + 1, np.int64)
        for i, char in enumerate(text):
            place = start + i + lane
            inside = (place >= 0) & (place < len(part))
            same = inside & (part[np.where(inside, place, 0)] == char)
            step = np.minimum(cost + ~same, np.append(cost[1:], budget + 1) + 1)
            cost = np.minimum.accumulate(step - lane) + lane
            if cost.min() > budget:
                return None
        return int(cost.min())


class ShortItems:
    """Hashes of short items by their number of words."""

    form = staticmethod(exact)

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = items
        self.known: dict[int, dict[int, list[int]]] = {}
        for i, (_, text) in enumerate(items):
            words = text.split()
            value = int(window_hashes(word_hashes(words), len(words))[0])
            self.known.setdefault(len(words), {}).setdefault(value, []).append(i)

    def search(self, texts: list[bytes]) -> dict[tuple[int, int], int]:
        """No edits for each (text, item) that is found."""
        found = {}
        for row, text in enumerate(texts):
            words = word_hashes(text.split())
            for size, known in self.known.items():
                windows = window_hashes(words, size)
                for value in np.unique(windows[np.isin(windows, np.fromiter(known, np.uint64, len(known)))]).tolist():
                    found |= {(row, i): 0 for i in known[value]}
        return found


def _chunks(texts: list[bytes], size: int = 1 << 17) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size or i == len(texts) - 1:
            yield first, i + 1
            first, held = i + 1, 0


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits``: each benchmark item that a document holds, with its fewest edits."""
    out_type = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id bigint, edits int"

    def search(index: GramIndex | ShortItems) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                texts = [index.form(text.as_py() or "") for text in batch.column("text")]
                found = {}
                for first, last in _chunks(texts):
                    found |= {(first + row, item): n for (row, item), n in index.search(texts[first:last]).items()}
                ids = batch.column("doc_id").take(pa.array([row for row, _ in found], pa.int64()))
                items = pa.array([index.items[item][0] for _, item in found], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, items, pa.array(found.values(), pa.int32())], ["doc_id", "item_id", "edits"])

        return docs.select("doc_id", "text").mapInArrow(run, out_type)

    result, blocks = None, {GramIndex: [], ShortItems: []}
    sizes = dict.fromkeys(blocks, 0)

    def take_along(kind: type) -> None:
        nonlocal result
        found = search(kind(blocks[kind]))
        result = found if result is None else result.union(found)
        blocks[kind], sizes[kind] = [], 0

    for row in items.select(F.col("item_id").cast("bigint"), "text").toLocalIterator():
        kind = GramIndex if len(plain(row["text"] or "")) >= MIN_CHARS else ShortItems
        text = kind.form(row["text"] or "")
        if text:
            blocks[kind].append((row["item_id"], text))
            sizes[kind] += len(text)
        if sizes[kind] >= BLOCK_CHARS:
            take_along(kind)
    for kind in blocks:
        if blocks[kind]:
            take_along(kind)
    return docs.sparkSession.createDataFrame([], out_type) if result is None else result


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    return docs.join(find_passages(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its number of edits."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
