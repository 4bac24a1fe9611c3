import os
import random

import pytest
from tokenizers import Tokenizer

from quarry.llm.word_bpe import decode, encode, token_count, token_digests_job, tokenizer_file

# Made-up texts with uncommon spacing, scripts and control strings.
ODD = [
    None, "", " ", "\n\n  x", "it's we'll I'D", "a  b   c", "tab\t\tend\t", "x<|endoftext|> y <|endoftext|>",
    "é́ 漢字かな １２３ ½ ²", "🙂🙂 👩‍👩‍👧", "   wide", "\x1c\x1d \x85 z", "no\x00zero", "a" * 3000, " " * 200_000 + "x", "<|endoftext", "​﻿",
]


def test_ids_equal_the_tokenizer_and_decode_back(spark):
    rng = random.Random(3)
    alphabet = "ab Z9'\n\t.é漢🙂 _-  <|>"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(500)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    source = tokenizer_file()
    tokenizer = Tokenizer.from_str(source)
    counts = {r.doc_id: r.n for r in docs.select("doc_id", token_count("text", source).alias("n")).collect()}
    for row in decode(encode(docs, source), source).collect():
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == expected, repr(row.text)
        assert counts[row.doc_id] == len(expected), repr(row.text)
        assert row.decoded == tokenizer.decode(expected, skip_special_tokens=False) == (row.text or "")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_document_has_a_digest(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = token_digests_job(spark, data).collect()
    assert len(rows) == spark.read.parquet(f"{data}/documents.parquet").count()


def test_empty_table(spark):
    source = tokenizer_file()
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs, source), source).count() == 0
