"""The corpus operators on small rows built here, odd ones included.

All texts, credentials and addresses are made up for these tests.
"""

import base64
import gzip
import random
import re
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import copied_spans, decontamination, line_dedup, near_duplicates, quality, secrets, sharding, toxicity, url_filter

# Every table of documents here has null and empty texts, a repeated row and columns that clash with results.
SCHEMA = "doc_id long, text string, kept string, class_id string, lines int, n_removed_lines int"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts: dict):
    rows = [(i, t, "x", "y", 1, 2) for i, t in texts.items()]
    odd = [(901, None, None, None, None, None), (902, "", "", "", 0, 0), (903, " \n\t", "", "", 0, 0)]
    return spark.createDataFrame([*rows, rows[-1], *odd], SCHEMA) if rows else spark.createDataFrame([], SCHEMA)


def test_copied_passages_go_from_later_documents(spark):
    a, b, c = words(1, 130), words(2, 90), words(3, 40)
    texts = {1: a, 2: b[:30] + a[20:75] + b[30:], 3: b[10:29] + a[30:79], 4: c + a[60:130] + c, 5: a, 6: ["z"] * 120, 7: ["z"] * 60}
    rows = copied_spans.remove_copied(table(spark, {i: "\n ".join(t) for i, t in texts.items()})).distinct().collect()
    got = {r.doc_id: (r.n_removed, r.kept) for r in rows}
    seen = set()
    for i, text in texts.items():
        windows = [tuple(text[k : k + 50]) for k in range(len(text) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        assert got[i] == (len(gone), " ".join(w for k, w in enumerate(text) if k not in gone))
        seen.update(windows)
    assert got[901] == got[902] == got[903] == (0, "")


def test_shards_have_nearly_equal_bytes_and_gapless_slots(spark):
    texts = {i: " ".join(words(i // 2, 5 + i % 90)) for i in range(400)} | {i: "copy " * 60 for i in range(400, 600)}
    rows = sharding.kd_shards(table(spark, texts), 5).collect()
    assert len(rows) == len(texts) + 4
    size = {s: sum(r["size"] for r in rows if r.shard == s) for s in range(5)}
    assert max(size.values()) < 1.1 * min(size.values())
    for s in size:
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.kd_shards(table(spark, {}), 5).count() == 0


def test_lines_like_earlier_ones_go(spark):
    base = words(4, 10)
    near, far = [*base[:9], "new"], [*base[:8], "two", "new"]
    texts = {1: " ".join(base) + "\nshort line\n\nend", 2: " ".join(near) + "\nshort line", 3: " ".join(far), 4: " ".join(reversed(base))}
    got = {r.doc_id: (r.text, r.n_removed_lines, r.kept) for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert got[1] == (texts[1], 0, "x")
    assert got[2] == ("", 2, "x")
    # 8 of 12 words are shared with line 1, but 9 of 11 with the line of document 2.
    assert got[3] == ("", 1, "x") and got[4] == ("", 1, "x")
    assert got[901][:2] == (None, 0) and got[903][:2] == (" \n\t", 0)


def test_short_lines_like_earlier_ones_go(spark):
    texts = {1: "}\n\na b\na b c d\n}", 2: "b a\na b c\n\na b c d e\n}", 3: "a b c x\nc b a\na b d\n}"}
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    # Four of five words are enough, three of four are not.
    assert got[1] == ("}\n\na b\na b c d", 1)
    assert got[2] == ("a b c\n", 3)
    assert got[3] == ("a b c x\na b d", 2)


def test_near_duplicates_share_the_smallest_id(spark):
    base = words(5, 200)
    edited, moved, other = [*base[:100], "new", *base[101:]], base[100:] + base[:100], words(6, 200)
    texts = {10: base, 11: edited, 12: moved, 13: other, 14: base, 15: ["few", "words"], 16: ["Few", "words!"]}
    docs = table(spark, {i: " ".join(t) for i, t in texts.items()})
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {10: 10, 11: 10, 12: 12, 13: 13, 14: 10, 15: 15, 16: 15, 901: 901, 902: 901, 903: 903}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {10, 12, 13, 15, 901, 903}


def test_secrets_are_found_through_nested_encodings():
    secret = "api_key: 0123456789"
    packed = base64.b64encode(gzip.compress(secret.encode(), mtime=0)).decode()
    twice = base64.b64encode(quote(packed).encode()).decode()
    for text, layer in ((secret, 0), (quote(secret), 1), (packed, 1), (twice, 2)):
        found = secrets.scan(f"é {text} end")
        assert [(f["kind"], f["start"], f["layer"]) for f in found] == [("assign", 2, layer)], text
        assert found[0]["end"] == 2 + len(text)
    # A failed match uses up its text: the second keyword is part of the first one's value.
    assert secrets.scan("token: token: abcdefgh") == []
    assert secrets.scan("") == []


def test_secrets_are_found_in_wrapped_and_embedded_base64():
    # Credentials made up for this test.
    secret = "api_key: 0123456789"
    for before in range(30, 62):
        plain = f"{'é ' * 10}{'x' * before} {secret} {' '.join(words(12, 30))}"
        for data in (plain.encode(), gzip.compress(plain.encode(), mtime=0)):
            code = base64.b64encode(data).decode()
            for end in ("\n", "\r\n", "\n  "):
                wrapped = end.join(code[k : k + 76] for k in range(0, len(code), 76))
                for text in (f"see {wrapped} end", f"see\n{wrapped}\nThe end"):
                    found = secrets.scan(text)
                    assert [f["kind"] for f in found] == ["assign"], text
                    assert 4 <= found[0]["start"] < found[0]["end"] <= 4 + len(wrapped)
    code = base64.b64encode(secret.encode()).decode()
    for before in ("https://h.io/", "https://h.io/a/", "id_", "key-", "a/bc/def_"):
        for token in (code, base64.b64encode(gzip.compress(secret.encode(), mtime=0)).decode()):
            found = secrets.scan(f"{before}{token} end")
            assert [(f["kind"], f["start"], f["end"]) for f in found] == [("assign", len(before), len(before + token))]


def test_url_rules_and_mined_tokens(spark):
    urls = ["http://A.Example.NET/en/x", "http://b.net/q#f", "https://x.org/fr/", "http://net", "no scheme", None, "http://shop.io/pills/7?ref=1"]
    labelled = [(f"http://shop.io/pills/{i}", True) for i in range(40)] + [(f"http://shop.io/books/{i}", False) for i in range(60)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_filter.judge_urls(pages, spark.createDataFrame([*labelled, (None, True), ("x", None)], "url string, bad boolean"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert got == {
        0: ("a.example.net", "/en/x", "example.net/en/", "allow"), 1: ("b.net", "/q", "net/", "block"),
        2: ("x.org", "/fr/", "org/fr/", "allow"), 3: ("net", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("shop.io", "/pills/7", None, "block"),
    }


def test_benchmark_passages_are_found_with_edits(spark):
    rng, item = random.Random(8), " ".join(words(7, 40))
    text = list(item)
    for _ in range(len(item) // 12):
        text[rng.randrange(len(text))] = "k"
    around = " ".join(words(8, 60))
    docs = table(spark, {1: f"{around} {item.upper()}! {around}", 2: around + " " + "".join(text), 3: around, 4: item[: len(item) // 2]})
    items = spark.createDataFrame([(5, item), (6, ""), (7, None), (8, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_passages(docs, items).collect()}
    assert set(got) == {(1, 5), (2, 5)} and got[1, 5] == 0 < got[2, 5]
    assert {r.doc_id for r in decontamination.without_benchmark(docs, items).collect()} == {3, 4, 901, 902, 903}
    assert decontamination.find_passages(docs, items.where("item_id > 5")).count() == 0


def test_quality_metrics_equal_a_plain_count(spark):
    texts = {1: "the a b the a b the a b", 2: "of it\nof it\n\n x#*  y", 3: "one two", 4: " ".join(["the", "of", *words(9, 70)])}
    got = {r.doc_id: r for r in quality.judge(table(spark, texts)).collect()}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        covered = {k + j for k, t in enumerate(triples) if triples.count(t) > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
    assert (got[2].n_symbols, got[2].n_dup_lines) == (2, 1)
    assert got[4].kept and not got[901].kept and "too few words" in got[901].failed_rules
    assert {r.doc_id for r in quality.keep_good(table(spark, texts)).collect()} == {4}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(10)
    common, insults = words(11, 300), ["zubbel", "krotzig", "zubbelei", "flonk"]
    texts = {i: " ".join(rng.choices(common, k=40) + (rng.choices(insults, k=2) if i % 5 == 0 else [])) for i in range(600)}
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((got[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600))
    assert got[901] < 0.5
    assert toxicity.score(docs, toxicity.fit(docs, labels.where("false"))).where(F.col("score") >= 0.5).count() == 0


@pytest.mark.parametrize("apply", [
    copied_spans.remove_copied, line_dedup.remove_repeated_lines, near_duplicates.without_near_duplicates, secrets.find_secrets, quality.keep_good,
])
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(table(spark, {})).count() == 0


def test_a_similar_line_behind_closer_but_different_ones_is_found(spark):
    """Made-up lines of one template: the nearest candidates differ too much, an earlier one does not."""
    rng = random.Random(5)
    shared = [f"common{i}" for i in range(12)]
    lines = []
    for _ in range(400):
        words = shared[: rng.randint(6, 12)] + [f"w{rng.randint(0, 9)}" for _ in range(rng.randint(0, 4))]
        lines.append(" ".join(words))
    sets = [set(line.split()) for line in lines]
    repeats = [
        any(len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8 for j in range(i)) for i in range(len(sets))
    ]
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    removed = {r.doc_id: r.n_removed_lines == 1 for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert removed == dict(enumerate(repeats))


def test_a_secret_far_inside_a_compressed_layer_is_found():
    """The credential is made up for this test."""
    packed = base64.b64encode(gzip.compress(b"plain words " * 6_200_000 + b"password=madeup123", 1)).decode()
    assert [(s["kind"], s["start"], s["end"]) for s in secrets.scan(f"see {packed}")] == [("assign", 4, 4 + len(packed))]
