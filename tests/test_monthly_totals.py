"""Totals refreshed for some months equal totals computed from scratch."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quarry.plans import monthly_totals as m
from quarry.session import materialize
from quarry.sources.tables import load_retail_star
from quarry.sources.versions import read_version, version_path
from tests.oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_restatement_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = m.dashboard_restatement_job(spark, base).collect()
    assert rows
    assert_same_rows(rows, duck_rows(base, m.DASHBOARD_RESTATEMENT_SQL))


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_inserts_corrections_moves_and_deletions(spark, sf001, scratch):
    star = load_retail_star(spark, sf001)
    first = m.refresh_monthly_totals(star, scratch)
    assert same(read_version(spark, scratch, first), m.monthly_totals(star))
    lines = star.items.filter("row_id % 500 < 4").orderBy("row_id")
    target = star.orders.orderBy("order_id").first().order_id
    kind = F.col("row_id") % 500
    corrected = lines.filter(kind > 0).withColumns(
        {
            "sales": F.when(kind == 1, F.col("sales") + 1).otherwise(F.col("sales")).cast("decimal(15,4)"),
            "order_id": F.when(kind == 2, F.lit(target)).otherwise(F.col("order_id")),
            "row_id": F.when(kind == 3, F.col("row_id") + 10**9).otherwise(F.col("row_id")),
        }
    )
    kept = star.items.join(lines.filter(kind < 3).select("row_id"), "row_id", "left_anti")
    changed = replace(star, items=materialize(kept.unionByName(corrected)))
    touched = lines.select("row_id").union(corrected.select("row_id"))
    second = m.refresh_monthly_totals(changed, scratch, m.touched_months([star, changed], touched))
    assert same(read_version(spark, scratch, second), m.monthly_totals(changed))
    moved = m.restated_totals(spark, scratch).agg(F.sum(F.col("lines_after") - F.col("lines_before"))).first()[0]
    assert moved == changed.items.count() - star.items.count()
    # The same change again restates nothing.
    m.refresh_monthly_totals(changed, scratch, m.touched_months([star, changed], touched))
    assert m.restated_totals(spark, scratch).isEmpty()


def test_a_stopped_refresh_is_not_seen(spark, sf0001, scratch):
    star = load_retail_star(spark, sf0001)
    first = m.refresh_monthly_totals(star, scratch)
    # A version without its success marker, as a stopped write leaves it.
    half = m.monthly_totals(star).limit(1)
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(version_path(scratch, first + 1))
    assert m.refresh_monthly_totals(star, scratch, [dt.date(2023, 5, 1)]) == first + 1
    assert m.restated_totals(spark, scratch).isEmpty()


def test_only_the_touched_months_are_computed(spark, sf0001):
    star = load_retail_star(spark, sf0001)
    months = [dt.date(2023, 5, 1), dt.date(2023, 12, 1)]
    some = m.monthly_totals(star, months)
    assert same(some, m.monthly_totals(star).filter(F.col("month_start").isin(months)))
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(order_date,2024-01-01" in plan
    assert m.monthly_totals(star, []).isEmpty()
