"""Profit causes, column dependencies, installments and reorders against plain versions of their definitions."""

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from quarry.plans import dependencies, installments, profit_causes, reorders
from quarry.session import checkpoint_dir, materialize
from quarry.sources.tables import Marketplace, RetailStar, load_retail_star, read_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (profit_causes.profit_change_drivers_job, profit_causes.PROFIT_CHANGE_DRIVERS_SQL),
        (profit_causes.loss_hotspots_job, profit_causes.LOSS_HOTSPOTS_SQL),
        (installments.installment_cash_plan_job, installments.INSTALLMENT_CASH_PLAN_SQL),
    ],
    ids=["drivers", "hotspots", "installments"],
)
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base).collect(), duck_rows(base, sql), tol=1e-5)


def test_effects_add_up_to_the_change(spark, sf001):
    rows = profit_causes.profit_change_drivers_job(spark, sf001).collect()
    assert rows
    for r in rows:
        effects = r.volume_effect + r.price_effect + r.cost_effect + float(r.range_effect)
        assert effects == pytest.approx(float(r.profit_after - r.profit_before), abs=0.01)


def test_a_shop_that_loses_money_as_a_whole_has_one_hotspot(spark, sf0001):
    star = load_retail_star(spark, sf0001)
    items = star.items.withColumn("profit", F.lit(-1).cast("decimal(15,4)"))
    [row] = profit_causes.loss_hotspots(RetailStar(star.customers, star.products, star.orders, items)).collect()
    assert row[:6] == (None,) * 6 and row.profit == -row.lines
    assert profit_causes.loss_hotspots(RetailStar(star.customers, star.products, star.orders, items.limit(0))).isEmpty()


def plain_dependencies(names, rows):
    rows = set(rows)
    found = set()
    for i, j in permutations(range(len(names)), 2):
        seen = defaultdict(Counter)
        for row in rows:
            if row[i] is not None:
                seen[row[i]][row[j]] += 1
        conflicts = sum(len(c) > 1 for c in seen.values())
        found.add((names[i], names[j], len(seen), conflicts, sum(c.total() - max(c.values()) for c in seen.values())))
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_dependencies_equal_plain_counts(spark, request, folder):
    df = read_table(spark, request.getfixturevalue(folder), "store_staging_rows")
    got = {tuple(r) for r in dependencies.column_dependencies(df).collect()}
    assert got == plain_dependencies(df.columns, [tuple(r) for r in df.collect()])


def test_dependencies_of_missing_and_odd_values(spark):
    # Made-up rows: a missing value, a repeated row, two zeros, and names that need quoting.
    rows = [("a", 0.0, None), ("a", -0.0, "x"), ("a", 0.0, None), (None, 1.0, "x"), ("A", 1.0, " x")]
    df = spark.createDataFrame(rows, "`first.name` string, x double, p string")
    got = {tuple(r) for r in dependencies.column_dependencies(df).collect()}
    assert got == plain_dependencies(df.columns, rows)
    empty = dependencies.column_dependencies(df.limit(0)).collect()
    assert len(empty) == 6 and all(r[2:] == (0, 0, 0) for r in empty)


@pytest.mark.parametrize("rows_per_task", [4, 40, 400])
def test_dependencies_with_frequent_values_and_many_tasks(spark, rows_per_task):
    # Made-up rows: keys, a skewed column with gaps, a constant, and a rarely broken dependency.
    rows = [
        (i, None if i % 11 == 0 else "often" if i % 3 else f"v{i % 40}", "same", i % 7, None if i % 50 == 0 else i % 7 // 2)
        for i in range(300)
    ]
    df = spark.createDataFrame(rows + rows[:20], "k int, skewed string, one string, seven int, half int")
    got = [tuple(r) for r in dependencies.column_dependencies(df, rows_per_task).collect()]
    assert len(got) == 20 and set(got) == plain_dependencies(df.columns, rows)


def test_dependencies_scan_once_for_keys_and_columns_of_frequent_values(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(dependencies, "materialize", noted)
    # Made-up rows: a key, an empty column, one of two values, and two that are mostly the same, with gaps.
    rows = [(f"k{i}", None, i % 2, None if i % 9 == 0 else i // 10 if i % 5 == 0 else -1, i % 50 // 45) for i in range(200)]
    df = spark.createDataFrame(rows + rows[:20], "key string, empty int, two int, rare int, few int")
    got = [tuple(r) for r in dependencies.column_dependencies(df, 80).collect()]
    assert len(got) == 20 and set(got) == plain_dependencies(df.columns, rows)
    # Distinct rows, rows dealt out by column, and pairs of frequent values.
    assert [p.count("Relation [") for p in plans[1:]] == [1, 1]


def test_dependencies_count_few_rows_between_tasks(spark, sf0001):
    df = read_table(spark, sf0001, "store_staging_rows")
    before = set(os.listdir(_shared(spark)))
    dependencies.column_dependencies(df).collect()
    new = [os.path.join(_shared(spark), f) for f in set(os.listdir(_shared(spark))) - before]
    # The distinct rows themselves, and a few counts for each pair of columns; not one for each pair of values.
    rows = df.distinct().count()
    assert len(new) == 2 and sum(spark.read.parquet(f).count() for f in new) <= rows + 2 * 21 * 20


def _shared(spark) -> str:
    return checkpoint_dir(spark).removeprefix("file:")


def test_installments_of_single_payments(spark):
    # Made-up orders: one paid in three parts, one in none, one months later, one not delivered.
    orders = spark.createDataFrame(
        [
            ("a", "delivered", "2021-11-30 10:00:00"),
            ("b", "delivered", "2021-11-01 00:00:00"),
            ("c", "delivered", "2022-03-05 00:00:00"),
            ("d", "shipped", "2020-01-01 00:00:00"),
        ],
        "order_id string, order_status string, order_purchase_timestamp string",
    )
    paid = [("a", 1, 3, "100.00"), ("a", 1, 3, "100.00"), ("b", 1, 0, "5.01"), ("c", 1, None, None), ("d", 1, 1, "9.00")]
    payments = spark.createDataFrame(
        paid, "order_id string, payment_sequential int, payment_installments int, payment_value string"
    ).withColumn("payment_value", F.col("payment_value").cast("decimal(12,2)"))
    rows = installments.installment_cash_plan(Marketplace(None, orders, payments)).orderBy("month_start").collect()
    assert [(r.month_start.isoformat()[:7], r.parts_due, str(r.amount_due), str(r.still_owed)) for r in rows] == [
        ("2021-11", 2, "38.35", "66.66"),
        ("2021-12", 1, "33.33", "33.33"),
        ("2022-01", 1, "33.33", "0.00"),
        ("2022-02", 0, "0.00", "0.00"),
        ("2022-03", 1, "0.00", "0.00"),
    ]
    assert installments.installment_cash_plan(Marketplace(None, orders.limit(0), payments)).isEmpty()


@pytest.mark.parametrize("first_day", [None, dt.date(2022, 4, 1)])
def test_reorder_chances_are_calibrated_and_beat_recency(spark, first_day):
    # Some 10,000 customers: among 1,000, chance alone moves the areas by more than they differ.
    orders = read_table(spark, os.path.join(data_root(), "sf0.1"), "store_orders")
    chances = reorders.customer_reorder_forecast(orders, first_day)
    start = first_day or orders.agg(F.max("order_date")).first()[0] - dt.timedelta(89)
    before = orders.filter(F.col("order_date") < F.lit(start)).groupBy("customer_id").agg(F.max("order_date").alias("d"))
    after = orders.filter(F.col("order_date").between(F.lit(start), F.lit(start + dt.timedelta(89))))
    judged = (
        before.join(chances, "customer_id", "left")
        .join(after.select("customer_id", F.lit(1.0).alias("ordered")).distinct(), "customer_id", "left")
        .select("reorder_probability", F.unix_date("d").cast("double").alias("latest"), F.coalesce("ordered", F.lit(0.0)).alias("label"))
        .cache()
    )
    assert judged.count() == before.count() == chances.count()
    assert judged.filter("reorder_probability BETWEEN 0 AND 1").count() == judged.count()
    mean, share = judged.agg(F.avg("reorder_probability"), F.avg("label")).first()
    assert mean == pytest.approx(share, abs=0.05)
    area = {c: BinaryClassificationEvaluator(rawPredictionCol=c).evaluate(judged) for c in ("reorder_probability", "latest")}
    assert area["reorder_probability"] >= max(0.5, area["latest"])


def test_reorders_without_history(spark, sf0001):
    orders = read_table(spark, sf0001, "store_orders")
    assert reorders.customer_reorder_forecast(orders.limit(0)).isEmpty()
    first = orders.agg(F.min("order_date")).first()[0]
    rows = reorders.customer_reorder_forecast(orders, first + dt.timedelta(30)).collect()
    assert rows and {r.reorder_probability for r in rows} == {0.5}
