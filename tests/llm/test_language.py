import numpy as np
from pyspark.sql import functions as F

from quarry.llm.language import document_languages_job, fit, ngrams, presence, train_language_model


def plain_ngrams(text):
    letters = "".join(c.lower()[0] if c.isalpha() else " " for c in text)
    padded = " " + " ".join(letters.split()) + " "
    return {padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)} if letters.strip() else set()


def test_kernel_is_the_share_of_common_ngrams():
    texts = ["The cat, the hat!", "le chat 12 — LE", "été 漢字", "x", "a" * 5000]
    grams = [ngrams(t) for t in texts]
    known = np.unique(np.concatenate(grams))
    kernel = presence(grams, known) @ presence(grams, known).T
    plain = [plain_ngrams(t) for t in texts]
    expected = [[len(a & b) / np.sqrt(len(a) * len(b)) for b in plain] for a in plain]
    np.testing.assert_allclose(kernel, expected, atol=1e-6)


def test_long_texts_lose_no_ngram(monkeypatch):
    text = "".join(chr(97 + i * i % 26) + " " * (i % 3 == 0) for i in range(2000))
    whole = ngrams(text)
    monkeypatch.setattr("quarry.llm.language.SLICE", 100)
    assert set(whole) <= set(ngrams(text))


def test_held_out_accuracy(spark, sf001):
    found = document_languages_job(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").filter("held_out AND lang IS NOT NULL")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.filter("score < 0 OR score > 1 OR score IS NULL").isEmpty()


def test_odd_texts(spark):
    rows = [(1, "the cat and the hat", "en"), (2, "le chat et le chapeau", "fr"), (3, None, "en"), (4, "12 !", None), (None, "", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("label", F.lit(0))
    model = train_language_model(docs)
    found = {r.doc_id: r.found for r in docs.select("doc_id", model.detect().alias("found")).collect()}
    assert (found[1].language, found[2].language) == ("en", "fr")
    assert [tuple(found[i]) for i in (3, 4, None)] == [("und", 0.0)] * 3
    untaught = train_language_model(docs.filter("lang IS NULL"))
    assert {r.found.language for r in docs.select(untaught.detect().alias("found")).collect()} == {"und"}
    assert fit([], []).languages == ()
