import collections
import random

from pyspark.sql import functions as F

from quarry.llm.rule_cascade import cascade, measured_order, quality_rules, text_measures


def by_hand(text):
    text = text or ""
    for c in "\t\x0b\f\r":
        text = text.replace(c, " ")
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = collections.Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    return words, repeated


def test_measures_equal_plain_counts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "a a a a", "a b c a b c", "x y | z\nx y | z\n\n", "é#$ <b>", "one", "a a a"]
    texts += [" ".join(rng.choices("abcd", k=rng.randrange(40))).replace("a b", "a\nb") for _ in range(200)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, extra string")
    for r in text_measures(df).collect():
        words, repeated = by_hand(r.text)
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated)), r.text
        assert r.n_symbols == sum(c in "#*$%&|<>" for w in words for c in w)
        lines = [x for x in (r.text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert r.n_dup_lines == len(lines) - len(set(lines))
    assert text_measures(df.limit(0)).count() == 0


def test_order_changes_the_work_not_the_verdict(spark):
    df = spark.range(1000).withColumn("text", F.lit("x"))
    rules = {"none": F.lit(False), "most": F.col("id") > 100, "null": F.lit(None).cast("boolean"), "few": F.col("id") < 5}
    order = measured_order(df, rules)
    assert order[0] == "most" and set(order) == set(rules)
    kept = {r.id for r in cascade(df, rules, order).filter("kept").collect()}
    assert kept == {r.id for r in cascade(df, rules, order[::-1]).filter("kept").collect()} == set(range(5, 101))


def test_rules_keep_prose_and_reject_junk(spark):
    # Made-up texts: plain prose, then the kinds of junk the rules are for.
    prose = "The river rose after the rain, and people moved their boats up to the meadow. " * 2
    junk = ["WIN!! NOW!! BUY!! " * 20, "buy*** now### sale$$$ " * 20, "same line\n" * 30]
    df = text_measures(spark.createDataFrame([(t,) for t in [prose, *junk]], "text string"))
    assert [r.kept for r in cascade(df, quality_rules()).collect()] == [True, False, False, False]
