import random

from pyspark.sql import functions as F

from quarry.llm import minhash
from quarry.llm.minhash import near_duplicates


def brute_force(rows, percent=85, size=5):
    """Components over all pairs of full shingle sets."""
    sets = {}
    for doc_id, text in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        k = min(size, len(w))
        sets[doc_id] = {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set()
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j]:
                if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    low, high = sorted((top(i), top(j)))
                    parent[high] = low
    return {(i, len(s), top(i), top(i) == i) for i, s in sets.items()}


def test_components_equal_all_pairs_comparison(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([4, 60, 150, 900]))
        for edits in (0, 0, 1, 2, 3, 5, 9):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    rng.shuffle(rows)
    rows += [None, "", " \n ", "One two", "one  TWO", "one", "Élan one", "élan one"]
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute_force(rows)


def test_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, None)], schema)
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 1, 1, True), (1, 1, 1, True), (None, 1, 1, False), (2, 0, 2, True)], key=str)


def test_a_repeated_id_with_other_texts_loses_no_link(spark):
    rows = []
    for i in range(12):
        text = " ".join(f"t{i}w{j}" for j in range(80))
        # Every first text has id 0, every second one no id; the near copies have ids of their own.
        rows += [(0 if i % 2 else None, text), (100 + i, text + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).filter("doc_id >= 100").collect()}
    assert found == {100 + i: 0 if i % 2 else 100 + i for i in range(12)}
    assert near_duplicates(docs).filter("doc_id IS NULL").select("component_id").distinct().count() == 6


def pages_with_a_common_menu(pages):
    """Made-up pages: 200 words of menu, 60 of their own; every tenth page has a near copy."""
    menu = " ".join(f"menu{i}" for i in range(200))
    texts = [f"{menu} " + " ".join(f"p{page}w{i}" for i in range(60)) for page in range(pages)]
    return list(enumerate(texts + [f"{text} more" for text in texts[::10]]))


def test_pages_with_a_common_menu(spark):
    rows = pages_with_a_common_menu(150)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute_force(rows)


def test_any_crowd_is_searched_whole(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_CROWD", 0)
    test_components_equal_all_pairs_comparison(spark)


def test_rare_shingles_join_alike_pages_only(spark):
    rows = pages_with_a_common_menu(300)
    texts = spark.createDataFrame(rows, "id long, text string").select(
        F.col("id").cast("string").cast("binary").alias("node"), "text"
    )
    rare = minhash.rare_shingles(texts, 85, 5)
    pairs = rare.alias("x").join(rare.alias("y"), "shingle").filter("x.node < y.node")
    assert pairs.select("x.node", "y.node").distinct().count() == 30


def edited_copies(copies, edits):
    """Made-up copies of one text of 150 words, each with other words of its own in some places."""
    rng = random.Random(3)
    texts = []
    for copy in range(copies):
        words = [f"w{i}" for i in range(150)]
        for place in rng.sample(range(5, 145, 6), edits(copy)):
            words[place] = f"copy{copy}word{place}"
        texts.append(" ".join(words))
    return list(enumerate(texts))


def test_copies_too_different_to_link_are_not_paired(spark):
    texts = spark.createDataFrame(edited_copies(100, lambda copy: 4), "id long, text string").select(
        F.col("id").cast("string").cast("binary").alias("node"), "text"
    )
    rare = minhash.rare_shingles(texts, 80, 5)
    assert rare.alias("x").join(rare.alias("y"), "shingle").filter("x.node < y.node").count() == 0


def test_copies_around_the_limit_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_CROWD", 8)
    rows = edited_copies(120, lambda copy: 1 + copy % 5)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs, percent=80).collect()} == brute_force(rows, 80)
