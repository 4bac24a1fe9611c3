import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quarry.plans import adhoc, dashboard, learning, retail
from quarry.sources.tables import load_retail_star, read_table
from tests.oracle import duck_rows


def _auc(scores, labels):
    """Area under the ROC curve by the rank-sum formula (ties averaged)."""
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    labels = np.asarray(labels)
    pos, neg = labels.sum(), len(labels) - labels.sum()
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_loss_classifier_beats_discount_alone(spark, sf001):
    star = load_retail_star(spark, sf001)
    scored = learning.loss_line_classifier(star).toPandas()
    lines = learning.order_lines(star).filter(learning.is_test_line()).toPandas()
    assert len(scored) == len(lines) and scored.row_id.is_unique
    joined = lines.merge(scored, on="row_id")
    assert joined.loss_probability.between(0, 1).all()
    model_auc = _auc(joined.loss_probability, joined.label.astype(int))
    discount_auc = _auc(joined.discount, joined.label.astype(int))
    assert model_auc >= 0.5 and model_auc >= discount_auc


def test_training_lines_are_dealt_out_by_number(spark, sf001, monkeypatch):
    tasks, fit = [], learning.GBTClassifier.fit

    def counted(model, data):
        tasks.append(data.rdd.getNumPartitions())
        return fit(model, data)

    monkeypatch.setattr(learning.GBTClassifier, "fit", counted)
    monkeypatch.setattr(learning, "LINES_PER_TASK", 500)
    star = load_retail_star(spark, sf001)
    learning.loss_line_classifier(star, max_iter=1)
    lines = learning.order_lines(star).filter(~learning.is_test_line()).count()
    assert tasks == [-(-lines // 500)]


def test_approx_customer_revenue_quantiles_within_rank_error(spark, sf001):
    got = retail.approx_customer_revenue_quantiles_job(spark, sf001).collect()
    revenue = sorted(
        r[1]
        for r in duck_rows(
            sf001,
            "SELECT o.customer_id, SUM(i.sales) FROM store_order_items i "
            "JOIN store_orders o ON i.order_id = o.order_id GROUP BY 1",
        )
    )
    n = len(revenue)
    assert [r.decile for r in got] == list(range(1, 10))
    values = [r.value for r in got]
    assert values == sorted(values)
    for r in got:
        assert r.customers == n
        lo = max(1, int(r.decile * n / 10 - 0.01 * n) - 1)
        hi = min(n, int(r.decile * n / 10 + 0.01 * n) + 2)
        assert r.value in revenue[lo - 1 : hi]


def test_preview_rows_come_from_the_table(spark, sf001):
    table = read_table(spark, sf001, "store_staging_rows")
    for n in (5, 100, 1000):
        rows = adhoc.preview(table, n)
        assert rows.count() == min(n, table.count())
        assert rows.exceptAll(table).count() == 0


def test_run_sql_binds_named_parameters(spark, sf001):
    out = adhoc.run_sql_query_job(spark, sf001)
    total = sum(r.orders for r in out.filter("shop = 'store'").collect())
    expected = duck_rows(
        sf001, "SELECT COUNT(*) FROM store_orders WHERE order_date >= DATE '2021-01-01'"
    )[0][0]
    assert total == expected
    shown = adhoc.run_sql(spark, "SHOW TABLES")
    assert "store_orders" in {r.tableName for r in shown.collect()}


def test_apply_changes_counts_rows(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    created = orders.filter(F.col("order_status") == "created").count()
    unavailable = orders.filter(F.col("order_status") == "unavailable").count()
    extra = orders.limit(3).withColumn("order_id", F.concat(F.lit("copy-"), "order_id"))
    result = adhoc.apply_changes(
        orders,
        [
            adhoc.Insert(extra),
            adhoc.Update(F.col("order_status") == "created", {"order_status": F.lit("approved")}),
            adhoc.Delete(F.col("order_status") == "unavailable"),
            # A NULL predicate touches nothing.
            adhoc.Delete(F.lit(None).cast("boolean")),
        ],
    )
    assert result.affected == [
        ("insert", 3), ("update", created), ("delete", unavailable), ("delete", 0),
    ]
    assert result.table.count() == orders.count() + 3 - unavailable
    assert result.table.filter(F.col("order_status") == "created").count() == 0


def test_dashboard_refresh_publishes_all_reports(spark, sf001, scratch):
    folder = os.path.join(scratch, "dash")
    cache = dashboard.DashboardCache(spark, sf001, folder, ttl=300)
    first = {r.report: r for r in cache.summary().collect()}
    assert set(first) == set(dashboard.REPORTS)
    assert len({r.refreshed_at for r in first.values()}) == 1
    again = {r.report: r for r in cache.summary().collect()}
    assert again == first  # served from the last refresh within the ttl
    other = dashboard.DashboardCache(spark, sf001, folder, ttl=300)
    assert {r.report: r for r in other.summary().collect()} == first  # as another process would
    assert dashboard.DashboardCache(spark, sf001, folder, ttl=0).age() < 300
    star = load_retail_star(spark, sf001)
    for name, build in dashboard.REPORTS.items():
        assert first[name].row_count == build(star).count()
    cats = cache.report("category_performance").collect()
    assert len(cats) == first["category_performance"].row_count
    later = dashboard.refresh_reports(star, folder, dt.datetime(2030, 1, 1))
    assert {r.refreshed_at for r in later.collect()} == {dt.datetime(2030, 1, 1)}


def test_readers_never_see_a_half_published_refresh(spark, sf0001, scratch):
    from quarry.sources.versions import version_path

    folder = os.path.join(scratch, "dash")
    star = load_retail_star(spark, sf0001)
    dashboard.refresh_reports(star, folder, dt.datetime(2030, 1, 1))
    before = dashboard.read_report(spark, folder, "kpi_summary").collect()
    # A later refresh that wrote one report and stopped before publishing.
    later = version_path(folder, int(dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000))
    # A made-up partial report, never published.
    spark.createDataFrame([(1,)], "x int").write.parquet(os.path.join(later, "kpi_summary"))
    assert dashboard.read_report(spark, folder, "kpi_summary").collect() == before
    summary = dashboard.read_published_summary(spark, folder).collect()
    assert {r.refreshed_at for r in summary} == {dt.datetime(2030, 1, 1)}
