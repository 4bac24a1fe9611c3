import pytest
from pyspark.sql import functions as F

from quarry.plans import retail
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    ("kpi_summary", retail.kpi_summary_job, retail.KPI_SUMMARY_SQL),
    ("monthly_performance", retail.monthly_performance_job, retail.MONTHLY_PERFORMANCE_SQL),
    ("monthly_margin", retail.monthly_margin_job, retail.MONTHLY_MARGIN_SQL),
    ("category_performance", retail.category_performance_job, retail.CATEGORY_PERFORMANCE_SQL),
    (
        "subcategory_performance",
        retail.subcategory_performance_job,
        retail.SUBCATEGORY_PERFORMANCE_SQL,
    ),
    ("loss_making_categories", retail.loss_making_categories_job, retail.LOSS_MAKING_CATEGORIES_SQL),
    ("category_profit_share", retail.category_profit_share_job, retail.CATEGORY_PROFIT_SHARE_SQL),
    (
        "top_customers_by_revenue",
        retail.top_customers_by_revenue_job,
        retail.TOP_CUSTOMERS_BY_REVENUE_SQL,
    ),
    (
        "top_customers_by_profit",
        retail.top_customers_by_profit_job,
        retail.TOP_CUSTOMERS_BY_PROFIT_SQL,
    ),
    ("top_loss_customers", retail.top_loss_customers_job, retail.TOP_LOSS_CUSTOMERS_SQL),
    (
        "top_customer_names_by_revenue",
        retail.top_customer_names_by_revenue_job,
        retail.TOP_CUSTOMER_NAMES_BY_REVENUE_SQL,
    ),
    (
        "top_customer_names_by_profit",
        retail.top_customer_names_by_profit_job,
        retail.TOP_CUSTOMER_NAMES_BY_PROFIT_SQL,
    ),
    (
        "top_loss_customer_names",
        retail.top_loss_customer_names_job,
        retail.TOP_LOSS_CUSTOMER_NAMES_SQL,
    ),
    ("unprofitable_customers", retail.unprofitable_customers_job, retail.UNPROFITABLE_CUSTOMERS_SQL),
    (
        "unprofitable_customer_categories",
        retail.unprofitable_customer_categories_job,
        retail.UNPROFITABLE_CUSTOMER_CATEGORIES_SQL,
    ),
    (
        "customer_loss_attribution",
        retail.customer_loss_attribution_job,
        retail.CUSTOMER_LOSS_ATTRIBUTION_SQL,
    ),
    ("customer_loss_rank", retail.customer_loss_rank_job, retail.CUSTOMER_LOSS_RANK_SQL),
    (
        "loss_making_customer_categories",
        retail.loss_making_customer_categories_job,
        retail.LOSS_MAKING_CUSTOMER_CATEGORIES_SQL,
    ),
    ("orders_by_category", retail.orders_by_category_job, retail.ORDERS_BY_CATEGORY_SQL),
    ("orders_by_region", retail.orders_by_region_job, retail.ORDERS_BY_REGION_SQL),
    ("orders_by_state", retail.orders_by_state_job, retail.ORDERS_BY_STATE_SQL),
    ("top_states_by_orders", retail.top_states_by_orders_job, retail.TOP_STATES_BY_ORDERS_SQL),
    (
        "top_customers_by_orders",
        retail.top_customers_by_orders_job,
        retail.TOP_CUSTOMERS_BY_ORDERS_SQL,
    ),
    ("region_performance", retail.region_performance_job, retail.REGION_PERFORMANCE_SQL),
    ("state_performance", retail.state_performance_job, retail.STATE_PERFORMANCE_SQL),
    ("state_profit_extremes", retail.state_profit_extremes_job, retail.STATE_PROFIT_EXTREMES_SQL),
    (
        "monthly_category_performance",
        retail.monthly_category_performance_job,
        retail.MONTHLY_CATEGORY_PERFORMANCE_SQL,
    ),
    ("shipping_delay_by_mode", retail.shipping_delay_by_mode_job, retail.SHIPPING_DELAY_BY_MODE_SQL),
    ("discount_profitability", retail.discount_profitability_job, retail.DISCOUNT_PROFITABILITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    actual = job(spark, base).collect()
    expected = duck_rows(base, sql)
    assert_same_rows(actual, expected)


def test_category_revenues_add_up_to_total(spark, sf001):
    cats = retail.category_performance_job(spark, sf001).agg(F.sum("revenue")).first()[0]
    total = retail.kpi_summary_job(spark, sf001).first()["revenue"]
    assert cats == total


def test_reports_are_sorted(spark, sf001):
    rows = retail.category_performance_job(spark, sf001).collect()
    assert [r.profit for r in rows] == sorted((r.profit for r in rows), reverse=True)
    rows = retail.customer_loss_rank_job(spark, sf001).collect()
    assert [r.loss_rank for r in rows] == sorted(r.loss_rank for r in rows)
    rows = retail.state_profit_extremes_job(spark, sf001).collect()
    assert [r.profit for r in rows] == sorted(r.profit for r in rows)
