"""Near-duplicate classes in a large group of texts that share a long passage.  All texts are made up."""

from tallyspark.llm.near_duplicates import SMALL, near_duplicate_classes


def test_pairs_are_found_among_many_texts_with_one_passage(spark):
    passage = " ".join(f"shared{i}" for i in range(200))
    rows = []
    for family in range(2 * SMALL):
        own = [f"own{family}x{i}" for i in range(60)]
        rows.append((2 * family, f"{passage} {' '.join(own)}"))
        rows.append((2 * family + 1, f"{passage} {' '.join(own[:-1])} changed"))
    classes = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    # Not all links within a class are tried, so none are counted.
    assert classes.columns == ["doc_id", "class_id"]
    got = {r.doc_id: r.class_id for r in classes.collect()}
    assert got == {doc_id: doc_id - doc_id % 2 for doc_id, _ in rows}


def test_rows_without_an_id_have_no_class(spark):
    rows = [(None, "one two three four five six"), (3, "one two three four five six"), (None, None), (4, "one two three four five six")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.class_id) for r in near_duplicate_classes(docs).collect()]
    assert sorted(got, key=str) == [(3, 3), (4, 3), (None, None), (None, None)]


def test_short_texts_are_equal_only_by_their_real_characters(spark):
    texts = ["一", "丷", "“Été” 一", "été, 一!", "“Café” au_lait", "café au lait", "ЁЖ", "ёж", "Ёж ж"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8}
