"""Stored monthly totals behind the dashboard, kept up to date month by month.

Revenue, profit and number of lines per month, state and product category are
stored as a versioned table.  After a change to the warehouse only the months
with touched orders are computed again; the others are taken over.  A refresh
writes a whole new version, so readers see all old or all new totals, and a
refresh that stopped half-way is simply repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.warehouse import load_staging_rows, merge_staging_into_star, publish_star, read_published_star
from quarry.session import new_folder
from quarry.sources.tables import RetailStar, load_retail_star, read_table
from quarry.sources.versions import finished_versions, latest_version, read_version, write_version

KEY = ["month_start", "state", "category"]
MEASURES = ["revenue", "profit", "lines"]


def monthly_totals(star: RetailStar, months: Collection[dt.date] | None = None) -> DataFrame:
    """Revenue, profit and lines per month, state and category; of the given months only, if any are given."""
    orders = star.orders.select("order_id", "state", F.trunc("order_date", "month").alias("month_start"), "order_date")
    if months:
        # The plain range on the stored date reaches the scan; the list then picks the months.
        after_last = (max(months) + dt.timedelta(days=31)).replace(day=1)
        orders = orders.filter(F.col("order_date") >= min(months)).filter(F.col("order_date") < after_last)
        orders = orders.filter(F.col("month_start").isin(list(months)))
    elif months is not None:
        orders = orders.limit(0)
    sold = (
        star.items.join(star.products.select("product_key", "category"), "product_key")
        .groupBy("order_id", "category")
        .agg(F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"), F.count("*").alias("lines"))
    )
    money = "decimal(25,4)"
    return (
        sold.join(orders, "order_id")
        .groupBy(*KEY)
        .agg(
            F.sum("revenue").cast(money).alias("revenue"),
            F.sum("profit").cast(money).alias("profit"),
            F.sum("lines").alias("lines"),
        )
    )


def touched_months(stars: Sequence[RetailStar], lines: DataFrame) -> list[dt.date]:
    """Months of the orders that hold any of ``lines`` (row_id) in any of ``stars``.

    Give the warehouse before and after a change: a corrected line may have
    moved to another order, a deleted one is in the former warehouse only.
    """
    changed = lines.select("row_id").distinct()
    found = [
        star.orders.join(star.items.join(changed, "row_id", "left_semi").select("order_id"), "order_id", "left_semi")
        .select(F.trunc("order_date", "month").alias("month"))
        .distinct()
        for star in stars
    ]
    return sorted({row.month for row in reduce(DataFrame.union, found).collect() if row.month})


def refresh_monthly_totals(star: RetailStar, folder: str, months: Collection[dt.date] | None = None) -> int:
    """Store the totals of ``star`` as a new version in ``folder``; the version's number.

    With ``months`` only these are computed, and the newest version supplies
    the others.  The first refresh of a folder always computes all.
    """
    spark = star.items.sparkSession
    latest = latest_version(spark, folder)
    if latest is None or months is None:
        totals = monthly_totals(star)
    else:
        others = read_version(spark, folder, latest).filter(~F.col("month_start").isin(list(months)))
        totals = others.unionByName(monthly_totals(star, months))
    version = (latest or 0) + 1
    write_version(totals, folder, version)
    return version


def restated_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals that differ between the two newest versions, old beside new; 0 where there were no lines."""
    before, after = (read_version(spark, folder, v) for v in finished_versions(spark, folder)[-2:])
    same_key = [before[k].eqNullSafe(after[k]) for k in KEY]
    sides = [
        F.coalesce(side[m], F.lit(0)).cast(side.schema[m].dataType).alias(f"{m}_{name}")
        for m in MEASURES
        for name, side in (("before", before), ("after", after))
    ]
    differs = reduce(lambda a, b: a | b, [F.col(f"{m}_before") != F.col(f"{m}_after") for m in MEASURES])
    keys = [F.coalesce(before[k], after[k]).alias(k) for k in KEY]
    return before.join(after, same_key, "full").select(*keys, *sides).filter(differs)


def dashboard_restatement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the staging export into the warehouse and report every monthly total that this changed."""
    folder = new_folder(spark, "restatement")
    before = load_retail_star(spark, base_dir)
    refresh_monthly_totals(before, f"{folder}/totals")
    loaded = load_staging_rows(read_table(spark, base_dir, "store_staging_rows")).loaded
    publish_star(merge_staging_into_star(before, loaded), f"{folder}/star")
    after = read_published_star(spark, f"{folder}/star")
    refresh_monthly_totals(after, f"{folder}/totals", touched_months([before, after], loaded))
    return restated_totals(spark, f"{folder}/totals")


DASHBOARD_RESTATEMENT_SQL = """
WITH staged AS (
  SELECT row_id, order_id, state, category, CAST(sales AS DECIMAL(15,4)) AS sales, CAST(profit AS DECIMAL(15,4)) AS profit,
         CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) AS order_date
  FROM (SELECT DISTINCT * FROM store_staging_rows)
  WHERE try_strptime(order_date, '%m/%d/%Y') IS NOT NULL AND try_strptime(ship_date, '%m/%d/%Y') IS NOT NULL
), known AS (
  SELECT i.row_id, i.order_id, p.category, i.sales, i.profit FROM store_order_items i JOIN store_products p USING (product_key)
), orders AS (
  SELECT order_id, order_date, state FROM store_orders
  UNION ALL
  SELECT order_id, arg_max(order_date, row_id), arg_max_null(state, row_id) FROM staged
  WHERE order_id NOT IN (SELECT order_id FROM store_orders) GROUP BY order_id
), lines AS (
  SELECT 'before' AS side, * FROM known
  UNION ALL
  SELECT 'after', * FROM known WHERE row_id NOT IN (SELECT row_id FROM staged)
  UNION ALL
  SELECT 'after', row_id, order_id, category, sales, profit FROM staged
), totals AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, state, category,
         COALESCE(SUM(sales) FILTER (side = 'before'), 0) AS revenue_before,
         COALESCE(SUM(sales) FILTER (side = 'after'), 0) AS revenue_after,
         COALESCE(SUM(profit) FILTER (side = 'before'), 0) AS profit_before,
         COALESCE(SUM(profit) FILTER (side = 'after'), 0) AS profit_after,
         COUNT(*) FILTER (side = 'before') AS lines_before, COUNT(*) FILTER (side = 'after') AS lines_after
  FROM lines JOIN orders USING (order_id) GROUP BY 1, 2, 3
)
SELECT * FROM totals
WHERE revenue_before <> revenue_after OR profit_before <> profit_after OR lines_before <> lines_after
"""
