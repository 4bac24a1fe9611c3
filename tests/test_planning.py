"""Decision reports against SQL that follows their definitions row by row."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.plans import planning, warehouse
from tests.oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (planning.state_seasonality_job, planning.STATE_SEASONALITY_SQL),
        (planning.discount_cap_effect_job, planning.DISCOUNT_CAP_EFFECT_SQL),
        (planning.product_pruning_plan_job, planning.PRODUCT_PRUNING_PLAN_SQL),
        (planning.products_bought_together_job, planning.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ],
    ids=["seasonality", "discount_caps", "pruning", "bundles"],
)
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base).collect(), duck_rows(base, sql), tol=1e-6)


def test_line_changes_explain_the_reconciliation(spark, sf001):
    """Summed per measure, the changes are the difference of the two sides' totals."""
    changes = planning.staging_line_changes_job(spark, sf001)
    assert changes.count() == changes.select("row_id", "column_name").distinct().count() > 0
    totals = {r.measure: r.difference for r in warehouse.reconcile_staging_totals_job(spark, sf001).collect()}
    money = "decimal(38,4)"
    moved = changes.groupBy("column_name").agg(
        F.sum(F.col("warehouse_value").try_cast(money) - F.col("staging_value").try_cast(money)).alias("moved")
    )
    found = {r.column_name: r.moved for r in moved.collect()}
    for measure, difference in totals.items():
        assert found.get(measure, Decimal(0)) == difference
