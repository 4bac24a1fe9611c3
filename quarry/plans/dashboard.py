"""The dashboard bundle: twelve retail reports refreshed and published together.

A refresh computes all twelve reports from one read of the warehouse star,
writes each as a table under a new numbered version folder, and only then
marks the version complete; readers always take the newest complete version,
so no reader mixes two refreshes.  ``DashboardCache`` serves the last refresh
until it is ``ttl`` seconds old or a manual refresh is asked for.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import retail
from quarry.session import new_folder
from quarry.sources.tables import RetailStar, load_retail_star
from quarry.sources.versions import latest_version, read_version, version_path, write_version

# The twelve dashboard reports; customer lists group by name, as the dashboard shows them.
REPORTS: dict[str, Callable[[RetailStar], DataFrame]] = {
    "kpi_summary": retail.kpi_summary,
    "monthly_performance": retail.monthly_performance,
    "category_performance": retail.category_performance,
    "subcategory_performance": lambda s: retail.subcategory_performance(s, "Furniture"),
    "top_customer_names_by_revenue": lambda s: retail.top_customer_names_by_revenue(s, 10),
    "top_customer_names_by_profit": lambda s: retail.top_customer_names_by_profit(s, 10),
    "top_loss_customer_names": lambda s: retail.top_loss_customer_names(s, 10),
    "orders_by_category": retail.orders_by_category,
    "orders_by_region": retail.orders_by_region,
    "orders_by_state": retail.orders_by_state,
    "top_customers_by_orders": lambda s: retail.top_customers_by_orders(s, 10),
    "state_performance": retail.state_performance,
}

SUMMARY_SCHEMA = "report string, row_count bigint, refreshed_at timestamp"


def refresh_reports(
    star: RetailStar, folder: str, now: dt.datetime | None = None, parallelism: int = 4
) -> DataFrame:
    """Compute and publish the twelve reports as one new version; return its summary.

    The version number is the refresh time in milliseconds.  The summary
    table (report, row_count, refreshed_at) is written last and its
    ``_SUCCESS`` marker is what makes the version visible to readers.
    """
    spark = star.items.sparkSession
    # Per-order totals feed five of the reports and per-product totals two:
    # compute them once.
    star = retail.with_shared_totals(star)
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    version = int(now.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    base = version_path(folder, version)

    def publish(name: str) -> tuple[str, int, dt.datetime]:
        path = posixpath.join(base, name)
        REPORTS[name](star).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), now

    # The reports are independent: submit their jobs together so that the
    # cluster's task slots are shared among them instead of run one by one.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(publish, REPORTS))
    summary = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    write_version(summary.coalesce(1), posixpath.join(folder, "_published"), version)
    return read_published_summary(spark, folder)


def read_published_summary(spark: SparkSession, folder: str) -> DataFrame:
    published = posixpath.join(folder, "_published")
    version = latest_version(spark, published)
    if version is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return read_version(spark, published, version)


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One report of the newest complete refresh."""
    version = latest_version(spark, posixpath.join(folder, "_published"))
    if version is None:
        raise ValueError("no refresh published yet")
    return spark.read.parquet(posixpath.join(version_path(folder, version), name))


class DashboardCache:
    """Serve the last refresh until it is ``ttl`` seconds old or a refresh is forced."""

    def __init__(self, spark: SparkSession, base_dir: str, folder: str, ttl: float = 300.0):
        self.spark, self.base_dir, self.folder, self.ttl = spark, base_dir, folder, ttl

    def age(self) -> float:
        """Seconds since the newest complete refresh, whichever process made it."""
        version = latest_version(self.spark, posixpath.join(self.folder, "_published"))
        now = dt.datetime.now(dt.timezone.utc).timestamp()
        return float("inf") if version is None else now - version / 1000

    def summary(self, force: bool = False) -> DataFrame:
        if force or self.age() >= self.ttl:
            refresh_reports(load_retail_star(self.spark, self.base_dir), self.folder)
        return read_published_summary(self.spark, self.folder)

    def report(self, name: str, force: bool = False) -> DataFrame:
        self.summary(force)
        return read_report(self.spark, self.folder, name)


def refresh_dashboard_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh and publish the twelve dashboard reports; one summary row per report."""
    return refresh_reports(load_retail_star(spark, base_dir), new_folder(spark, "dashboard"))
