"""Removal of repeated lines; all texts are made up for the tests."""

import random

from tallyspark.llm import line_dedup


def test_long_lines_that_are_not_similar_enough_make_few_candidates(spark, monkeypatch):
    pick = random.Random(7)
    frequent = [f"often{i}" for i in range(400)]
    shared = [f"shared{i}" for i in range(70)]
    # Any two of these lines share about 70 of 90 words, a similarity near 0.65.
    texts = [" ".join(shared + pick.sample(frequent, 20)) for _ in range(40)]
    texts.append("\n".join([" ".join(frequent)] * 100))
    staged = {}

    def recorded(df, name):
        staged[name] = df.localCheckpoint()
        return staged[name]

    monkeypatch.setattr(line_dedup, "stage", recorded)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    removed = {r.doc_id: r.n_removed_lines for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert removed == {i: 99 if i == 40 else 0 for i in range(41)}
    assert staged["line-pairs"].select("doc_id", "line", "other_doc", "other_line").distinct().count() < 20


def test_long_texts_are_cut_between_lines(monkeypatch):
    texts = [b"a b a\n\n \nc\td", b"", b"e\n" * 9 + b"f g", b"\n\nh"]
    whole = [(row, place, len(set(line.split()))) for row, text in enumerate(texts) for place, line in enumerate(text.split(b"\n")) if line.split()]
    for size in (1, 5, 1 << 18):
        monkeypatch.setattr(line_dedup, "_PIECE_BYTES", size)
        found = [x for rows, places, sizes, _ in line_dedup._line_words(iter(texts)) for x in zip(rows.tolist(), places.tolist(), sizes.tolist())]
        assert found == whole
