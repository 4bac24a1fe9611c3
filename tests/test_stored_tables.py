"""Range checksums, changes file by file and bucketed tables."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.plans import baskets, comparison, stored_changes
from quarry.plans.adhoc import Delete, Insert, Update, apply_changes
from quarry.sources.tables import load_retail_star, read_table
from tests.oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (comparison.load_line_audit_job, comparison.LOAD_LINE_AUDIT_SQL),
        (baskets.discount_baskets_job, baskets.DISCOUNT_BASKETS_SQL),
    ],
)
def test_jobs_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    rows = job(spark, base).collect()
    assert rows
    assert_same_rows(rows, duck_rows(base, sql))


# ---------------------------------------------------------------- comparison


def test_every_kind_of_difference_is_found(spark):
    before = spark.range(-3_000_000, 3_000_000, 7).select(
        "id", F.when(F.col("id") % 5 != 0, F.col("id") * 0.5).alias("x"), F.lit(None).cast("double").alias("y")
    )
    changed = F.col("id").isin(-3_000_000, 4, 1_400_011)
    after = (
        before.filter("id <> 11")  # lost
        .withColumns({"x": F.when(changed, F.col("y")).otherwise(F.col("x")), "y": F.when(changed, F.col("x"))})
        .union(spark.createDataFrame([(25, 1.0, None), (None, 2.0, None), (2**62, 3.0, None)], "id bigint, x double, y double"))
        .union(before.filter("id = 18"))  # now there twice
    )
    expected = before.exceptAll(after).select("*", F.lit(1).alias("sign"))
    expected = expected.union(after.exceptAll(before).select("*", F.lit(-1)))
    found = comparison.differing_rows(before, after, "id")
    signed = found.select("id", "x", "y", F.signum(F.col("rows_before") - F.col("rows_after")).cast("int"))
    assert_same_rows(signed.collect(), expected.collect())
    assert found.filter("id = 18").select("rows_before", "rows_after").collect() == [(1, 2)]


@pytest.mark.parametrize("ends", [(), (None,), (-(2**63), 2**63 - 1), (0, 0, None)])
def test_odd_keys(spark, ends):
    rows = spark.createDataFrame([(e, "a") for e in ends], "k bigint, v string")
    none = rows.limit(0)
    assert comparison.differing_rows(rows, rows, "k").isEmpty()
    assert comparison.differing_rows(rows, none, "k").agg(F.sum("rows_before")).first()[0] == (len(ends) or None)


def test_spans_cover_all_ranges():
    assert comparison.key_spans([], 4) == []
    assert comparison.key_spans([-1, 0, 5], 4) == [(-16, 15), (80, 95)]
    numbers = list(range(0, 300, 3))
    spans = comparison.key_spans(numbers, 2, most=8)
    assert len(spans) <= 8
    assert all(any(a <= n * 4 and n * 4 + 3 <= b for a, b in spans) for n in numbers)


def test_comparison_needs_like_columns(spark):
    with pytest.raises(ValueError, match="columns"):
        comparison.differing_rows(spark.range(1), spark.range(1).toDF("k"), "id")
    text = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(ValueError, match="whole number"):
        comparison.differing_rows(text, text, "k")


# ---------------------------------------------------------------- changes by file


def data_files(folder):
    return {
        os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
        for d, _, names in os.walk(f"{folder}/data") for f in names if f.endswith(".parquet")
    }


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_changes_equal_those_of_a_whole_table(spark, sf001, scratch):
    orders = read_table(spark, sf001, "shop_orders")
    stored_changes.store_table(orders.repartition(5), scratch)
    created = F.col("order_status") == "created"
    changes = [
        Update(created, {"order_status": F.lit("approved")}),
        Insert(orders.filter(created).withColumn("order_id", F.concat(F.lit("copy-"), "order_id"))),
        Delete(F.col("order_status") == "unavailable"),
        Update(F.col("order_id").startswith("copy-"), {"order_status": F.lit("unavailable")}),
        Delete(F.lit(None).cast("boolean")),
        Delete(created),
    ]
    expected = apply_changes(orders, changes)
    assert stored_changes.change_stored_table(spark, scratch, changes) == expected.affected
    assert same(stored_changes.read_stored_table(spark, scratch), expected.table)
    assert same(stored_changes.read_stored_table(spark, scratch, 0), orders)


def test_untouched_files_stay(spark, scratch):
    first = stored_changes.store_table(spark.range(0, 100, 1, 10), scratch)
    before = data_files(scratch)
    changes = [Update(F.col("id") == 42, {"id": F.lit(-42)}), Delete(F.col("id") == 47)]
    assert stored_changes.change_stored_table(spark, scratch, changes) == [("update", 1), ("delete", 1)]
    after = data_files(scratch)
    assert before.items() <= after.items()
    table = stored_changes.read_stored_table(spark, scratch)
    assert len(set(table.inputFiles()) - {f"file://{f}" for f in before}) == 1
    assert sorted(r.id for r in table.collect()) == [-42, *(i for i in range(100) if i not in (42, 47))]
    # Nothing touched: no new version.
    stored_changes.change_stored_table(spark, scratch, [Delete(F.col("id") == 47)])
    assert stored_changes.latest_version(spark, scratch) == first + 1
    stored_changes.change_stored_table(spark, scratch, [Delete(F.lit(True))])
    assert stored_changes.read_stored_table(spark, scratch).isEmpty()
    stored_changes.change_stored_table(spark, scratch, [Insert(spark.range(3))])
    assert stored_changes.read_stored_table(spark, scratch).count() == 3


def test_a_stop_or_a_second_writer_changes_nothing(spark, scratch, monkeypatch):
    stored_changes.store_table(spark.range(10), scratch)
    publish = stored_changes._publish

    def stopped(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(stored_changes, "_publish", stopped)
    with pytest.raises(KeyboardInterrupt):
        stored_changes.change_stored_table(spark, scratch, [Delete(F.col("id") < 5)])
    assert stored_changes.read_stored_table(spark, scratch).count() == 10

    def overtaken(session, folder, files, version):
        publish(session, folder, stored_changes._files(session, folder), version)
        return publish(session, folder, files, version)

    monkeypatch.setattr(stored_changes, "_publish", overtaken)
    with pytest.raises(Exception, match="(?i)exists"):
        stored_changes.change_stored_table(spark, scratch, [Delete(F.col("id") < 5)])
    assert stored_changes.read_stored_table(spark, scratch).count() == 10


# ---------------------------------------------------------------- buckets


def test_orders_and_items_join_in_place(spark, sf001, scratch):
    star = load_retail_star(spark, sf001)
    namespace = f"test_{uuid.uuid4().hex}"
    baskets.store_in_buckets(star, namespace, scratch, buckets=6)
    bucketed = baskets.with_buckets(star, namespace)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = bucketed.items.groupBy("order_id").agg(F.sum("sales")).join(bucketed.orders, "order_id")
        plain = star.items.groupBy("order_id").agg(F.sum("sales")).join(star.orders, "order_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" in plain._jdf.queryExecution().executedPlan().toString()
        assert same(joined, plain)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
