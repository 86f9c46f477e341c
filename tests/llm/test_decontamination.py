"""Short benchmark items.  All texts are made up."""

from tallyspark.llm import decontamination


def test_short_items_match_exactly(spark):
    texts = {1: "He said: what is NINE, plus two?", 2: "what is nine plus three", 3: "awhat is nine plus two", 4: "日本 語", 5: "日本語", 6: None, 7: "plus two what is nine"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = [(10, "What is nine plus two?"), (11, "what is nine plus two"), (12, "日本語"), (13, "丷"), (14, "?!"), (15, None), (16, "plus two")]
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [(1, 10, 0), (1, 11, 0), (1, 16, 0), (3, 16, 0), (5, 12, 0), (7, 16, 0)]
