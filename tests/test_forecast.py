import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import active_customers as active
from quarry.plans import forecast
from quarry.sources.tables import load_retail_star, read_table


def month(date):
    return date.year * 12 + date.month - 1


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
@pytest.mark.parametrize("first_month", [None, dt.date(2022, 9, 1)])
def test_forecast_errs_less_than_repeating_last_year(spark, request, folder, first_month):
    star = load_retail_star(spark, request.getfixturevalue(folder))
    sold = {(r.region, r.sub_category, r.month): r.quantity for r in forecast.monthly_demand(star).collect()}
    rows = forecast.demand_forecast(star, first_month).collect()
    start = month(first_month) if first_month else max(at for *_, at in sold) - 2
    pairs = {key[:2] for key in sold if key[2] < start}
    assert {(r.region, r.sub_category, month(r.month_start)) for r in rows} == {
        (*pair, start + i) for pair in pairs for i in range(3)
    }
    assert len(rows) == 3 * len(pairs) and min(r.forecast_quantity for r in rows) >= 0
    error = repeated = 0
    for r in rows:
        actual = sold.get((r.region, r.sub_category, month(r.month_start)), 0)
        error += abs(r.forecast_quantity - actual)
        repeated += abs(sold.get((r.region, r.sub_category, month(r.month_start) - 12), 0) - actual)
    assert error <= repeated


def test_forecast_uses_no_later_sales_and_needs_no_history(spark, sf0001):
    star = load_retail_star(spark, sf0001)
    early = star.orders.filter("order_date < '2023-01-01'")
    cut = type(star)(star.customers, star.products, early, star.items)
    first = dt.date(2023, 1, 1)
    assert sorted(forecast.demand_forecast(star, first).collect()) == sorted(forecast.demand_forecast(cut, first).collect())
    few = type(star)(star.customers, star.products, star.orders.filter("order_date < '2019-04-01'"), star.items)
    assert forecast.demand_forecast(few, dt.date(2019, 4, 1)).filter("forecast_quantity IS NULL").isEmpty()
    none = type(star)(star.customers, star.products, star.orders.limit(0), star.items)
    assert forecast.demand_forecast(none).isEmpty()


def test_active_customers_of_any_period(spark, sf001, scratch):
    orders = read_table(spark, sf001, "store_orders")
    active.daily_customers(orders).write.mode("overwrite").parquet(scratch)
    stored = spark.read.parquet(scratch)
    days = {}
    for r in orders.select("order_date", "customer_id").collect():
        days.setdefault(r.order_date, set()).add(r.customer_id)
    first, last = min(days), max(days)

    def exact(start, end):
        return len(set().union(*(ids for day, ids in days.items() if start <= day <= end)))

    for start, end in [(first, last), (dt.date(2021, 3, 5), dt.date(2021, 3, 5)), (dt.date(2020, 1, 1), dt.date(2022, 6, 30))]:
        assert active.active_between(stored, start, end) == pytest.approx(exact(start, end), rel=0.03)
    trend = active.active_trend(stored, (1, 30, 365)).collect()
    assert [r.day for r in trend] == [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    for r in trend[::23]:
        for length in (1, 30, 365):
            wanted = exact(r.day - dt.timedelta(length - 1), r.day)
            assert r[f"active_{length}_days"] == pytest.approx(wanted, rel=0.05)


def test_active_customers_without_orders(spark):
    summaries = active.daily_customers(spark.createDataFrame([], "order_date date, customer_id string"))
    assert active.active_trend(summaries).isEmpty()
    assert active.active_between(summaries, dt.date(2020, 1, 1), dt.date(2021, 1, 1)) == 0
