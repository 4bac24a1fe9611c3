import os

from pyspark.sql import functions as F

from quarry.llm.cotraining import classify, train_quality_model


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    model = train_quality_model(docs, labels.filter(~held))
    rows = classify(docs, model).join(labels.filter(held), "doc_id").groupBy("quality", "kept").count().collect()
    count = {(r.quality, r.kept): r["count"] for r in rows}
    assert count[1, True] > 0.99 * (count[1, True] + count.get((1, False), 0))
    assert count[0, False] > 0.9 * (count[0, False] + count.get((0, True), 0))


def test_odd_rows_and_missing_labels(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string"
    docs = spark.createDataFrame(
        [(1, None, None, None, None, "x"), (2, "", "en", "a", 0, "x"), (2, "", "en", "a", 0, "x"), (None, "a b", "en", "a", -1, None)],
        schema,
    )
    none = spark.createDataFrame([], "doc_id long, quality int")
    one = spark.createDataFrame([(1, 1), (1, 1), (2, None)], "doc_id long, quality int")
    for labels in (none, one):
        rows = classify(docs, train_quality_model(docs, labels)).collect()
        assert len(rows) == 4 and all(0 <= r.quality_score <= 1 and r.kept for r in rows)
    assert classify(docs.limit(0), train_quality_model(docs.limit(0), one)).count() == 0


def test_rare_labels_still_teach(spark):
    """One document in a hundred has a label; a sample of all documents would hold some ten of them."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept = {0: [], 1: []}
    for draw in range(3):
        few = labels.orderBy(F.xxhash64(F.lit(draw), "doc_id")).limit(docs.count() // 100)
        model = train_quality_model(docs, few, sample_rows=1000)
        others = classify(docs, model).join(labels, "doc_id").join(few, "doc_id", "left_anti")
        for row in others.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect():
            kept[row.quality].append(row.share)
    # A few bad documents among the labels may happen to be odd ones, so two draws of three count.
    assert sorted(kept[0])[1] < 0.1 and min(kept[1]) > 0.97
