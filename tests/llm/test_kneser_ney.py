import collections
import dataclasses
import math
import os
import shutil

import numpy as np
import pytest

from quarry.llm.arrays import ArrayFolder, new_folder
from quarry.llm.kneser_ney import END, discounts, held_out_scores_job, score, train
from quarry.llm.text import word_hashes

TEXTS = ["a b c a b", "b c", "A b d", "the a b", None, "", "d d d d", "c a\tb c a b e"]


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def by_hand(train_texts, text):
    """The same smoothing over plain dictionaries."""
    split = lambda t: [*(t or "").lower().split(), None]
    pairs = collections.Counter(p for t in train_texts for p in zip(["<s>", *split(t)], split(t)))
    tally = lambda counts: [sum(c == i for c in counts) for i in range(1, 5)]
    before = collections.Counter(b for _, b in pairs)
    high, low = discounts(tally(pairs.values())), discounts(tally(before.values()))
    total, out = len(pairs), 0.0
    for a, b in zip(["<s>", *split(text)], split(text)):
        spare = sum(low[min(c, 3)] for c in before.values()) / total
        p = max(before[b] - low[min(before[b], 3)], 0) / total + spare / (len(before) + 1)
        after = [c for (x, _), c in pairs.items() if x == a]
        if after:
            spare = sum(high[min(c, 3)] for c in after) / sum(after)
            p = max(pairs[a, b] - high[min(pairs[a, b], 3)], 0) / sum(after) + spare * p
        out += math.log10(p)
    return out


def test_scores_equal_plain_smoothing(spark):
    model = train(docs(spark, TEXTS))
    asked = [*TEXTS, "a b unknown c", "unknown", "e e"]
    rows = score(docs(spark, asked), model).collect()
    assert [r.n_tokens for r in rows] == [len((t or "").split()) + 1 for t in asked]
    for row, text in zip(rows, asked):
        assert row.score == pytest.approx(by_hand(TEXTS, text), rel=1e-9)


def test_probabilities_after_a_word_sum_to_one(spark):
    model = train(docs(spark, TEXTS))
    known = np.sort(np.append(word_hashes([b"a", b"b", b"c", b"d", b"e", b"the"]), END))
    places = np.append(model.places(known)[0], -1)
    assert len(places) == model.distinct + 1
    for first in [*places, model.distinct]:
        assert model.probabilities(np.full(len(places), first), places).sum() == pytest.approx(1)


def test_held_out_texts_and_base_score(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = {r.doc_id: r for r in held_out_scores_job(spark, folder).collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    lower = lambda t: [*t.encode().lower().split(), None]
    seen = collections.Counter(w for i, t in texts.items() if not rows[i].held_out for w in lower(t))
    total, kinds = sum(seen.values()), len(seen)
    for i, row in rows.items():
        base = sum(math.log10((seen[w] + 1) / (total + kinds + 1)) for w in lower(texts[i]))
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert (row.train_tokens, row.n_known) == (total, sum(seen[w] > 0 for w in lower(texts[i])))
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_nothing_to_learn_from(spark):
    empty = docs(spark, ["x"]).limit(0)
    model = train(empty)
    assert score(empty, model).count() == 0
    row = score(docs(spark, ["x y"]), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)


def test_scores_are_the_same_from_the_first_published_copy(spark, scratch, monkeypatch):
    publish = ArrayFolder.publish

    def copy_once(folder, *args):
        """What executors keep where the shared folder is not mounted."""
        publish(folder, *args)
        copy = os.path.join(scratch, os.path.basename(folder.uri))
        if not os.path.exists(copy):
            shutil.copytree(folder.uri.removeprefix("file:"), copy)

    monkeypatch.setattr(ArrayFolder, "publish", copy_once)
    model = train(docs(spark, TEXTS))
    folders = {k: v for k, v in vars(model).items() if isinstance(v, ArrayFolder)}
    copies = {k: ArrayFolder(f"file://{scratch}/{os.path.basename(v.uri)}", v.bits) for k, v in folders.items()}
    for row, text in zip(score(docs(spark, TEXTS), dataclasses.replace(model, **copies)).collect(), TEXTS):
        assert row.score == pytest.approx(by_hand(TEXTS, text), rel=1e-9)


def test_a_missing_array_is_an_error(spark):
    folder = new_folder(spark)
    folder.publish(spark, "word")
    assert len(folder.load("word", 0, np.uint64)) == 0
    with pytest.raises(FileNotFoundError):
        folder.load("figures", 0, np.int64)
