"""The filter audit against running every order of the filters one after the other."""

import random
import re
from itertools import permutations

from tallyspark.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, failed string, part string"


def made_up_documents() -> list:
    rng = random.Random(2)
    rows = []
    for i in range(150):
        words = [rng.choice(["aa", "Bb", "CC", "d", "e%"][: rng.randint(2, 5)]) + str(rng.randint(0, 90)) for _ in range(rng.randint(20, 90))]
        rows.append((i, " ".join(words) if i % 3 else "the same text\n" * 30, rng.choice(["web", "book", None])))
    return [*rows, (200, None, None), (201, "", "web"), (202, " \t\n", "web"), (None, "", "web")]


def test_every_order_equals_running_its_filters(spark):
    rows, marks = made_up_documents(), {i: (int(i % 4 == 0), int(i % 7 == 0)) for i in range(100)}
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(0, 0, 0), (None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_orders(filter_audit.count_failures(docs, labels), "ABCDE").collect()}

    judged, seen = [], set()
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        capitals = sum("A" <= c <= "Z" for c in text)
        fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text), any(c in "#$%&*|" for c in text), text in seen)
        seen.add(text)
        judged.append((source or "", {f for f, bad in zip("ABCDE", fails) if bad}, *marks.get(i, (0, 0))))
    assert len(got) == 3 * 120 * 5
    for part in ("web", "book", ""):
        mine, shapley, expected = [j for j in judged if j[0] == part], dict.fromkeys("ABCDE", 0), {}
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [j for j in left if f in j[1]], [j for j in left if f not in j[1]]
                shapley[f] += len(gone)
                fails = sum(f in j[1] for j in mine)
                alone = sum(j[1] == {f} for j in mine)
                expected[part, "".join(order), step] = (len(left), len(gone), fails - len(gone), alone, sum(j[2] for j in gone), sum(j[3] for j in gone))
        for key, values in expected.items():
            assert got[key] == (*values, shapley[key[1][key[2] - 1]]), key


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.count_failures(docs, labels), "ABCDE").count() == 0


def test_repeated_rows_count_as_copies(spark):
    docs = spark.createDataFrame([(1, "text", "a", "", "")] * 3, SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.failed: r.docs for r in filter_audit.count_failures(docs, labels).collect()} == {0b00001: 1, 0b10001: 2}
