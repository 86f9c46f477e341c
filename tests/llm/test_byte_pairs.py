"""Encoding and decoding equal the tokenizer library on whole and odd texts."""

import os
import random
import uuid

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tallyspark.llm import byte_pairs

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)


def test_words_are_encoded_as_in_their_text():
    encoding, rng = byte_pairs._encoding(RANKS), random.Random(1)
    parts = ["a", "é", "1", " ", " ", "\n", "'s", "!", "\t", "\xa0", "　", "²", "it"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        ids = [i for word in byte_pairs.split_words(text) for i in encoding.encode_ordinary(word)]
        assert ids == encoding.encode_ordinary(text), repr(text)


def test_documents_round_trip(spark):
    texts = {1: "Hello  world\n\nit's <|endoftext|>", 2: "", 3: None, 4: "日本語 ​🙂 " * 300, 5: " "}
    docs = spark.createDataFrame([*texts.items(), (1, texts[1]), (None, "x")], "doc_id long, text string")
    rows = byte_pairs.decode(byte_pairs.encode(docs, RANKS), RANKS).collect()
    assert len(rows) == 7
    for row in rows:
        text = texts.get(row.doc_id, "x") or ""
        assert row.token_ids == byte_pairs._encoding(RANKS).encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_pairs.encode(docs.where("false"), RANKS).count() == 0


def test_documents_that_change_between_readings_fail_the_job(spark):
    def new_texts(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([uuid.uuid4().hex for _ in range(batch.num_rows)])], ["doc_id", "text"])

    changing = spark.range(20).mapInArrow(new_texts, "doc_id long, text string")
    with pytest.raises(PythonException, match="changed between two readings"):
        byte_pairs.encode(changing, RANKS).collect()
