"""Plan checks: the jobs stay JVM-side, prune and push down, and pre-aggregate."""

import pytest

from quarry.operators import ordered as o
from quarry.plans import  quality, retail
from quarry.sources.tables import load_marketplace

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = retail.subcategory_performance_job(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Furniture)" in plan
    assert "ReadSchema: struct<product_key:bigint,sales:decimal(15,4),profit:decimal(15,4)>" in plan


def test_items_are_aggregated_before_the_product_join(spark, sf001):
    plan = retail.category_performance_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join = plan.index("Join Inner")
    # The per-product aggregate of the items sits below the join.
    assert "Aggregate [product_key" in plan[join:]


def test_constraints_are_checked_without_shuffling_whole_rows(spark, sf001):
    plan = _plan(quality.check_constraints_job(spark, sf001))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "product_name" in line]


def _operators(df):
    """The operators of a plan from the top, without their arguments."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line.lstrip(" :+-").split(" ")[0] for line in plan.splitlines()]


@pytest.mark.parametrize("window", [o.global_row_number, lambda df, order: o.global_lag(df, order, "payment_value")])
def test_whole_table_windows_have_one_plan_at_every_size(spark, sf001, window):
    """Ten rows are cut into ranges as a whole table is, and no window sorts all rows in one task."""
    payments = load_marketplace(spark, sf001).payments
    order = [o.desc("payment_value"), o.asc("order_id"), o.asc("payment_sequential")]
    large, small = window(payments, order), window(payments.limit(10), order)
    assert _operators(large) == _operators(small)
    assert "windowspecdefinition(payment_value" not in large._jdf.queryExecution().optimizedPlan().toString()
