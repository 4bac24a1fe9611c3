import random

import numpy as np

from quarry.llm.syncmers import K, S, _run_hashes, fingerprint, likeness, likeness_of, syncmers, with_fingerprint


def prose(seed, n=3000):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiké", k=rng.randint(2, 9))) for _ in range(n // 6))


def test_choice_depends_on_the_run_alone():
    text = prose(1)
    alone = set(syncmers(text[500:1500])[0].tolist())
    hashes, places = syncmers(text)
    inside = {int(h) for h, p in zip(hashes, places) if 500 <= p <= 1500 - K}
    assert alone == inside and len(inside) > 50
    long = text * 200
    assert len(set(syncmers(long)[0].tolist())) <= len(hashes) + K


def test_choice_equals_a_plain_search():
    text = prose(9, 2000) + "aaaa" * 20
    inner = _run_hashes(np.frombuffer(text.encode("utf-32-le"), np.uint32), S).tolist()
    expected = []
    for place in range(len(text) - K + 1):
        window = inner[place : place + K - S + 1]
        if min(window) in (window[0], window[-1]):
            expected.append(place)
    assert syncmers(text)[1].tolist() == expected


def test_a_share_of_one_keeps_all_and_bounds_the_error_of_the_default():
    errors = []
    for seed in range(12):
        text = prose(seed, 40_000)
        cut = len(text) * (seed + 1) // 13
        other = text[:cut] + prose(seed + 100, 40_000)[cut:]
        whole = [fingerprint(t, 1) for t in (text, other)]
        exact = likeness(*whole, 1)
        all_runs = [set((syncmers(t)[0] >> np.uint64(24)).tolist()) for t in (text, other)]
        assert [{int(a.split(":")[0], 16) for a in f.split()} for f in whole] == all_runs
        # The texts share their start, so all shared runs are in the same order.
        assert exact == len(all_runs[0] & all_runs[1]) / len(all_runs[0] | all_runs[1])
        errors.append(likeness(fingerprint(text), fingerprint(other)) - exact)
    assert max(map(abs, errors)) < 0.08 and abs(sum(errors)) / len(errors) < 0.02


def test_likeness_follows_the_shared_part():
    a, b = prose(1), prose(2)
    three_quarters = a[: len(a) * 3 // 4] + b[: len(a) // 4]
    assert likeness(fingerprint(a), fingerprint(a)) == 1
    assert 0.35 < likeness(fingerprint(a), fingerprint(three_quarters)) < 0.85
    assert likeness(fingerprint(a), fingerprint(b)) < 0.05
    assert likeness(fingerprint(a), fingerprint("moved " + a)) > 0.8
    assert likeness("", fingerprint("x")) == 0 and likeness("", "") == 1


def test_edits_in_the_middle_cost_only_what_they_touch():
    text = prose(1)
    for places in ([1500], [600, 1200, 1800, 2400]):
        longer = shorter = text
        for place in reversed(places):
            longer = longer[:place] + " inserted" + longer[place:]
            shorter = shorter[:place] + shorter[place + 7 :]
        assert likeness(fingerprint(text), fingerprint(longer)) > 0.8
        assert likeness(fingerprint(text), fingerprint(shorter)) > 0.8
    halves = text[len(text) // 2 :] + text[: len(text) // 2]
    assert 0.3 < likeness(fingerprint(text), fingerprint(halves)) < 0.7


def test_a_passage_leaves_its_anchors_in_long_texts():
    passage = prose(3, 6000)
    anchors = [
        {a.split(":")[0] for a in fingerprint(before + passage + after).split()}
        for before, after in ((prose(4, 200_000), prose(5, 100_000)), (prose(6, 50_000), prose(7, 300_000)))
    ]
    assert len(anchors[0] & anchors[1]) > 50
    short = prose(8, 400)
    assert len(fingerprint(short).split()) == len(set(syncmers(short)[0].tolist()))


def test_odd_texts(spark):
    texts = [None, "", "x", "é", "same", "same", "a" * 100_000, "\x00" * 30]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = with_fingerprint(df).withColumn("own", likeness_of("fingerprint", "fingerprint")).orderBy("doc_id").collect()
    assert [r.fingerprint == "" for r in rows] == [True, True] + [False] * 6
    assert rows[4].fingerprint == rows[5].fingerprint and {r.own for r in rows} == {1.0}
    assert with_fingerprint(df.limit(0)).count() == 0
