"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

from tallyspark.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(400)} | {"a" * n for n in range(7, 30)}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    got = [tuple(r) for r in spelling.near_words(table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, len(a), b, len(b)) for a in words for b in words if one_edit_apart(a, b)}


def test_forms_and_roots(spark):
    counts = {"colouring": 900, "coloring": 80, "colorin": 8, "colourings": 90, "colouringz": 2, "elephant": 10, "elephants": 99, "elephanto": 99, "unrelated": 5}
    got = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    forms = {w: (r.form, r.form_n, r.root, r.n_near) for w, r in got.items()}
    assert forms == {
        "colouring": (None, None, "colouring", 3), "coloring": ("colouring", 900, "colouring", 2),
        "colorin": ("coloring", 80, "colouring", 1), "colourings": ("colouring", 900, "colouring", 2),
        "colouringz": ("colouring", 900, "colouring", 2), "elephant": (None, None, "elephant", 2),
        "elephants": (None, None, "elephants", 2), "elephanto": (None, None, "elephanto", 2), "unrelated": (None, None, "unrelated", 0),
    }


def test_word_counts_of_odd_texts(spark, monkeypatch):
    # Small pieces, so that long texts are cut between words.
    monkeypatch.setattr(spelling, "_PIECE", 50)
    rng = random.Random(4)
    names = ["".join(rng.choices("abcdeFü×", k=rng.randint(5, 12))) for _ in range(200)]
    texts = [" ".join(rng.choices(names, k=300)) + "一wortwortłwortwort" for _ in range(20)]
    rows = [*enumerate(texts), (None, texts[0]), (50, None), (51, ""), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int")
    expected = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            if check % 31 == 0:
                word = word[: check % len(word)] + word[check % len(word) + 1 :]
            expected[word] += len(word) >= 7
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {w: n for w, n in expected.items() if n > 1}


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "short words")], "doc_id long, text string")
    assert spelling.group_variants(spelling.count_words(docs)).count() == 0
