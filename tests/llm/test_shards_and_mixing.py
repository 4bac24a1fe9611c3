import collections
import os

import pytest

from quarry.llm.mixing import leaf_budgets, mix
from quarry.llm.shards import balanced_shards, document_shards_job


def test_shards_are_contiguous_gapless_and_even(spark):
    sizes = [(i * 7919) % 90 + 8 for i in range(2000)]
    rows = [(i // 2 if i < 400 else i, s, "x") for i, s in enumerate(sizes)] + [(None, 8, "x")]
    df = spark.createDataFrame(rows, "doc_id long, size long, slot string").repartition(7)
    got = balanced_shards(df, 9).collect()
    assert len(got) == len(rows)
    by_shard = collections.defaultdict(list)
    for r in got:
        by_shard[r.shard].append(r)
    share = sum(r[1] for r in rows) / 9
    last = -1
    for shard in range(9):
        members = sorted(by_shard[shard], key=lambda r: r.slot)
        assert [r.slot for r in members] == list(range(len(members)))
        assert abs(sum(r.size for r in members) - share) <= 98
        keys = [-1 if r.doc_id is None else r.doc_id for r in members]
        assert keys == sorted(keys) and keys[0] >= last
        last = keys[-1]
    assert balanced_shards(df.limit(0), 9).count() == 0


def test_documents_with_nulls_are_all_placed(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = document_shards_job(spark, data).collect()
    assert len(rows) == spark.read.parquet(f"{data}/documents.parquet").count()
    assert {r.size for r in rows if r.text_crc32 == 0} <= {8}


def test_shortage_goes_to_siblings_before_the_other_branch(spark):
    supply = spark.createDataFrame(
        [("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000), ("c", "x", 30)],
        "domain string, source string, tokens long",
    )
    rows = {(r.domain, r.source): r.budget for r in leaf_budgets(supply, ["domain", "source"], total=900).collect()}
    # Domain c holds 30 of its 300; a and b share the rest, and a's second source makes up for its first.
    assert rows == {("a", "x"): 10, ("a", "y"): 425, ("b", "x"): 218, ("b", "y"): 218, ("c", "x"): 30}
    left_out = leaf_budgets(supply, ["domain", "source"], {("b",): 0.0, ("a", "y"): 3.0}, total=300, max_epochs=2)
    rows = {(r.domain, r.source): r.budget for r in left_out.collect()}
    assert rows == {("a", "x"): 20, ("a", "y"): 220, ("c", "x"): 60}


def test_each_leaf_reads_up_to_its_budget(spark):
    rows = [(i, "w" * 40, "big" if i % 10 else "small", None) for i in range(3000)]
    rows += [(9000, None, "big", None), (9001, "", "small", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch string")
    got = mix(docs, ["source"], total=10_000, max_epochs=3, seed=4)
    assert got.columns == ["doc_id", "text", "source", "epoch"]
    read = collections.Counter(r.source for r in got.collect())
    assert read == {"small": 500, "big": 500}
    times = collections.Counter(r.doc_id for r in got.filter("source = 'small'").collect())
    assert sorted(collections.Counter(times.values()).items()) == [(1, 100), (2, 200)]
    assert mix(docs.limit(0), ["source"]).count() == 0
