import random

from pyspark.sql import functions as F

from quarry.llm.spelling import one_edit_pairs, spelling_variants, vocabulary


def edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def expected(counts, ratio=2):
    letters, found = set("".join(counts)), {}
    for word, n in counts.items():
        near = {w for w in edits(word, letters) if w != word and w in counts}
        most, form = min(((-counts[w], w) for w in near), default=(0, None))
        found[word] = (form, -most) if -most >= ratio * n and form else (None, None), len(near)
    rows = []
    for word, ((form, form_n), n_near) in found.items():
        root = word
        while found[root][0][0]:
            root = found[root][0][0]
        rows.append((word, counts[word], n_near, form, form_n, root))
    return sorted(rows)


def test_equals_trying_every_edit(spark):
    draw = random.Random(3)
    # Few letters, so that runs of one letter and pairs with several readings occur.
    words = {"".join(draw.choices("abé", k=draw.randint(1, 8))) for _ in range(900)}
    counts = {w: draw.choice([1, 2, 3, 5, 9, 40, 400]) for w in words}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, got.select("word", "n", "n_near", "form", "form_n", "root").collect())) == expected(counts)


def test_very_long_words():
    long = "ab" * 3000
    assert one_edit_pairs([long + "x", long + "y", long + "xz"], len(long) + 1) == [(long + "y", long + "x")] + [
        (long + "x", long + "xz")
    ]


def test_vocabulary_counts_whole_runs(spark):
    texts = ["Color colour; COLOR's", "ÉCOLE école color-coded", None, "", "1", "a" * 40_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("word", F.lit("x"))
    found = {r.word: r.n for r in vocabulary(docs, least_count=1).collect()}
    assert found == {"color": 3, "colour": 1, "École"[0] + "cole": 1, "école": 1, "coded": 1, "a" * 40_000: 1}
    assert {r.word for r in vocabulary(docs).collect()} == {"color"}


def test_empty_vocabulary(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    odd = spark.createDataFrame([(None, 3), ("", 3), ("a", 3), ("b", 9)], "word string, n long")
    assert {(r.word, r.n_near) for r in spelling_variants(odd).collect()} == {(None, 0), ("", 0), ("a", 1), ("b", 1)}
