import os

from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import word_bpe


def test_stages_keep_columns_and_take_effect(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    columns, rows = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data)
        assert docs.columns == columns, name
        docs = corpus_pipeline.materialize(docs)
        rows.append(docs.count())
    assert rows[0] > rows[1] > rows[2] == rows[3] != rows[4]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, data)
    assert last.count() == rows[4] and "token_ids" in last.columns


def test_empty_table(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{data}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data).count() == 0


def test_languages_get_equal_shares_of_real_tokens(spark):
    # Made-up texts; the second language needs more tokens for the same bytes.
    texts = {"en": "the house and the people of the world", "xx": "thé hoüse ànd peöple wörld"}
    rows = [(i, lang, "s", f"{text} {i}") for lang, text in texts.items() for i in range(400)]
    docs = spark.createDataFrame(rows + [(9, "en", "s", None)], "doc_id long, lang string, source string, text string")
    tokenizer = word_bpe.tokenizer_file()
    mixed = word_bpe.encode(corpus_pipeline.mix_sources(spark, docs, ""), tokenizer)
    en, xx = (r.n for r in mixed.groupBy("lang").agg(F.sum(F.size("token_ids")).alias("n")).orderBy("lang").collect())
    assert abs(en - xx) < 40
    both = word_bpe.encode(docs, tokenizer).withColumn("n", word_bpe.token_count("text", tokenizer))
    assert both.filter("n <> size(token_ids)").count() == 0


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    same, other, unnamed = (" ".join(f"{name}{i}" for i in range(80)) for name in "abc")
    rows = [(1, same), (5, same), (5, other), (7, unnamed + " more"), (7, unnamed), (None, unnamed), (None, same)]
    rows += [(8, "x y z"), (8, "x y z"), (None, "u v w"), (None, "u v w"), (9, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, (r.text or "none")[:2]) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, "a0"), (5, "b0"), (7, "c0"), (8, "x "), (None, "u "), (9, "no"), (9, "no")], key=str
    )
