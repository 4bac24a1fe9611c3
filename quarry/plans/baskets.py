"""Reports on whole orders, over warehouse tables stored in buckets of ``order_id``.

Orders and their items are the largest tables and are always joined on
``order_id``.  Stored in equal buckets of it, they are grouped and joined
without moving a row between executors.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_folder
from quarry.sources.catalog import create_namespace
from quarry.sources.tables import RetailStar, load_retail_star


def store_in_buckets(star: RetailStar, namespace: str, folder: str, buckets: int | None = None) -> None:
    """Create the tables ``orders`` and ``items`` of a namespace, in buckets of ``order_id``.

    The files go to ``folder``.  There are as many buckets as shuffle partitions
    unless stated otherwise; each is one file, sorted by ``order_id``.
    """
    spark = star.orders.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    create_namespace(spark, namespace)
    for name, rows in (("orders", star.orders), ("items", star.items)):
        writer = rows.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
        writer.option("path", f"{folder}/{name}").saveAsTable(f"`{namespace}`.{name}")


def with_buckets(star: RetailStar, namespace: str) -> RetailStar:
    """The warehouse with orders and items read from their bucketed tables; every retail report takes it."""
    spark = star.orders.sparkSession
    return replace(star, orders=spark.table(f"`{namespace}`.orders"), items=spark.table(f"`{namespace}`.items"))


def discount_baskets(star: RetailStar) -> DataFrame:
    """Do discounted lines bring full-price lines with them?

    Per region, order year and share of discounted lines in the order (``none``,
    ``some``, ``all``): orders, lines, revenue, the part of it sold at full price,
    profit, and the orders that lost money.  A missing discount is no discount;
    items without an order in the warehouse are left out.
    """
    discounted = F.coalesce(F.col("discount") > 0, F.lit(False))
    money = "decimal(38,4)"

    def total(column, name):
        return F.coalesce(F.sum(column), F.lit(0)).cast(money).alias(name)

    baskets = star.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(discounted).alias("cut_lines"),
        total(F.col("sales"), "revenue"),
        total(F.when(~discounted, F.col("sales")), "full_price_revenue"),
        total(F.col("profit"), "profit"),
    )
    kind = F.when(F.col("cut_lines") == 0, "none").when(F.col("cut_lines") == F.col("lines"), "all").otherwise("some")
    return (
        baskets.join(star.orders.select("order_id", "region", "order_date"), "order_id")
        .groupBy("region", F.year("order_date").alias("order_year"), kind.alias("discounted_lines"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("lines").alias("lines"),
            total(F.col("revenue"), "revenue"),
            total(F.col("full_price_revenue"), "full_price_revenue"),
            total(F.col("profit"), "profit"),
            F.count_if(F.col("profit") < 0).alias("loss_orders"),
        )
    )


# ---------------------------------------------------------------- jobs


def discount_baskets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store orders and items in buckets, then compare orders with and without discounted lines."""
    star = load_retail_star(spark, base_dir)
    namespace = f"baskets_{uuid.uuid4().hex}"
    store_in_buckets(star, namespace, new_folder(spark, "buckets"))
    return discount_baskets(with_buckets(star, namespace))


DISCOUNT_BASKETS_SQL = """
WITH baskets AS (
  SELECT order_id, COUNT(*) AS lines, COUNT(*) FILTER (discount > 0) AS cut_lines,
         COALESCE(SUM(sales), 0) AS revenue,
         COALESCE(SUM(sales) FILTER (discount IS NULL OR discount <= 0), 0) AS full_price_revenue,
         COALESCE(SUM(profit), 0) AS profit
  FROM store_order_items GROUP BY order_id
)
SELECT region, year(order_date) AS order_year,
       CASE cut_lines WHEN 0 THEN 'none' WHEN lines THEN 'all' ELSE 'some' END AS discounted_lines,
       COUNT(*) AS orders, SUM(lines) AS lines, SUM(revenue) AS revenue,
       SUM(full_price_revenue) AS full_price_revenue, SUM(profit) AS profit, COUNT(*) FILTER (profit < 0) AS loss_orders
FROM baskets JOIN store_orders USING (order_id) GROUP BY 1, 2, 3
"""
