"""Retail reports that explain profit: why it changed from year to year, and where losses come from.

Order lines are summed before they meet the products, so the best-selling
product is a few rows by the time it is joined.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.retail import MONEY
from quarry.session import materialize
from quarry.sources.tables import RetailStar, load_retail_star

GROUP = ["category", "sub_category"]
MEASURES = ["quantity", "sales", "profit"]
DIMENSIONS = ["region", "segment", "ship_mode", *GROUP, "discount"]


def _sums(columns: list[str]) -> list[Column]:
    return [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns]


def profit_change_drivers(star: RetailStar) -> DataFrame:
    """Each sub-category's change in profit from one year to the next, split by cause.

    Products sold in both years change profit by the units sold (at last
    year's profit per unit), by their price and by their unit cost; the range
    effect is the change of all products sold in one of the years only.  The
    four effects add up to the change.
    """
    dated = star.orders.select("order_id", F.year("order_date").alias("year")).filter("year IS NOT NULL")
    yearly = materialize(
        star.items.join(dated, "order_id")
        .groupBy("product_key", "year")
        .agg(*_sums(MEASURES))
        .join(star.products.select("product_key", *GROUP), "product_key")
        .groupBy(*GROUP, "product_key", "year")
        .agg(*_sums(MEASURES))
    )
    # Every year's figures count once as the later and once as the earlier of two years.
    roles = F.array(
        F.struct(F.col("year").alias("year"), F.lit(2).alias("side")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(1).alias("side")),
    )
    both = (
        yearly.select(*GROUP, "product_key", *MEASURES, F.explode(roles).alias("role"))
        .select(*GROUP, "product_key", *MEASURES, "role.*")
        .groupBy(*GROUP, "product_key", "year")
        .agg(
            *[
                F.coalesce(F.sum(F.when(F.col("side") == side, F.col(c))), F.lit(0)).alias(f"{c}{side}")
                for c in MEASURES
                for side in (1, 2)
            ]
        )
    )
    span = yearly.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    within = both.join(F.broadcast(span)).filter("year > first AND year <= last")

    q1, q2, sales1, sales2, profit1, profit2 = (
        F.col(f"{c}{side}").cast("double") for c in MEASURES for side in (1, 2)
    )
    stays = (F.col("quantity1") != 0) & (F.col("quantity2") != 0)
    cost1, cost2 = sales1 - profit1, sales2 - profit2
    effects = {
        "volume_effect": (q2 - q1) * F.try_divide(profit1, q1),
        "price_effect": sales2 - q2 * F.try_divide(sales1, q1),
        "cost_effect": q2 * F.try_divide(cost1, q1) - cost2,
    }
    return within.groupBy(*GROUP, "year").agg(
        F.sum("profit1").cast(MONEY).alias("profit_before"),
        F.sum("profit2").cast(MONEY).alias("profit_after"),
        *[F.coalesce(F.sum(F.when(stays, e)), F.lit(0.0)).alias(name) for name, e in effects.items()],
        F.coalesce(F.sum(F.when(~stays, F.col("profit2") - F.col("profit1"))), F.lit(0))
        .cast(MONEY)
        .alias("range_effect"),
    )


def loss_hotspots(star: RetailStar) -> DataFrame:
    """The broadest combinations of region, segment, ship mode, category, sub-category and discount that lose money.

    A combination fixes some of the six and leaves the others open (null).  It
    is left out if a broader one, which fixes only some of its values, already
    loses money.  Missing values are never fixed.
    """
    orders = star.orders.join(star.customers.select("customer_id", "segment"), "customer_id").select(
        "order_id", "region", "segment", "ship_mode"
    )
    sums = [F.sum(c).alias(c) for c in ("lines", "revenue", "profit")]
    cells = (
        star.items.join(orders, "order_id")
        .groupBy("product_key", "region", "segment", "ship_mode", "discount")
        .agg(F.count("*").alias("lines"), F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"))
        .join(star.products.select("product_key", *GROUP), "product_key")
        .groupBy(*DIMENSIONS)
        .agg(*sums)
    )
    combined = cells.cube(*DIMENSIONS).agg(*sums, *[F.grouping(d).alias(f"open_{d}") for d in DIMENSIONS])
    for d in DIMENSIONS:
        combined = combined.filter((F.col(f"open_{d}") == 1) | F.col(d).isNotNull())
    losing = materialize(
        combined.filter("profit < 0").select(
            *DIMENSIONS, "lines", F.col("revenue").cast(MONEY), F.col("profit").cast(MONEY)
        )
    )

    kinds = dict(losing.dtypes)

    def opened(some: tuple[str, ...]) -> Column:
        return F.struct(*[(F.lit(None).cast(kinds[d]) if d in some else F.col(d)).alias(d) for d in DIMENSIONS])

    broader = [opened(some) for n in range(1, len(DIMENSIONS) + 1) for some in combinations(DIMENSIONS, n)]
    covered = (
        losing.select(opened(()).alias("own"), F.explode(F.array(*broader)).alias("broader"))
        .filter("broader <> own")
        .join(losing.select(opened(()).alias("broader")), "broader", "left_semi")
        .select("own")
        .distinct()
    )
    return losing.withColumn("own", opened(())).join(covered, "own", "left_anti").drop("own")


# ---------------------------------------------------------------- jobs


def profit_change_drivers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profit_change_drivers(load_retail_star(spark, base_dir))


def loss_hotspots_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return loss_hotspots(load_retail_star(spark, base_dir))


PROFIT_CHANGE_DRIVERS_SQL = """
WITH lines AS (
  SELECT category, sub_category, product_key, year(order_date) AS year, quantity, sales, profit
  FROM store_order_items JOIN store_orders USING (order_id) JOIN store_products USING (product_key)
  WHERE order_date IS NOT NULL
), products AS (
  SELECT category, sub_category, product_key, year, coalesce(sum(quantity), 0) AS q,
         coalesce(sum(sales), 0) AS s, coalesce(sum(profit), 0) AS r
  FROM lines GROUP BY ALL
), years AS (
  SELECT unnest(generate_series((SELECT min(year) + 1 FROM lines), (SELECT max(year) FROM lines))) AS year
), keys AS (SELECT DISTINCT category, sub_category, product_key FROM products), sides AS (
  SELECT k.category, k.sub_category, y.year, coalesce(a.q, 0)::DOUBLE AS q1, coalesce(b.q, 0)::DOUBLE AS q2,
         coalesce(a.s, 0)::DOUBLE / nullif(q1, 0) AS p1, coalesce(b.s, 0)::DOUBLE / nullif(q2, 0) AS p2,
         (coalesce(a.s, 0) - coalesce(a.r, 0))::DOUBLE / nullif(q1, 0) AS c1,
         (coalesce(b.s, 0) - coalesce(b.r, 0))::DOUBLE / nullif(q2, 0) AS c2,
         coalesce(a.r, 0) AS r1, coalesce(b.r, 0) AS r2, q1 <> 0 AND q2 <> 0 AS stays
  FROM keys k CROSS JOIN years y
  LEFT JOIN products a ON a.product_key = k.product_key AND a.year = y.year - 1
       AND a.category IS NOT DISTINCT FROM k.category AND a.sub_category IS NOT DISTINCT FROM k.sub_category
  LEFT JOIN products b ON b.product_key = k.product_key AND b.year = y.year
       AND b.category IS NOT DISTINCT FROM k.category AND b.sub_category IS NOT DISTINCT FROM k.sub_category
  WHERE a.product_key IS NOT NULL OR b.product_key IS NOT NULL
)
SELECT category, sub_category, CAST(year AS INT), CAST(sum(r1) AS DECIMAL(25,4)), CAST(sum(r2) AS DECIMAL(25,4)),
       coalesce(sum((q2 - q1) * (p1 - c1)) FILTER (stays), 0), coalesce(sum(q2 * (p2 - p1)) FILTER (stays), 0),
       coalesce(sum(q2 * (c1 - c2)) FILTER (stays), 0),
       CAST(coalesce(sum(r2 - r1) FILTER (NOT stays), 0) AS DECIMAL(25,4))
FROM sides GROUP BY ALL
"""

LOSS_HOTSPOTS_SQL = """
WITH losing AS (
  SELECT region, segment, ship_mode, category, sub_category, discount,
         count(*) AS lines, sum(sales) AS revenue, sum(profit) AS profit
  FROM store_order_items JOIN store_orders USING (order_id) JOIN store_products USING (product_key)
  JOIN store_customers USING (customer_id)
  GROUP BY CUBE (region, segment, ship_mode, category, sub_category, discount)
  HAVING sum(profit) < 0
     AND (grouping(region) = 1 OR region IS NOT NULL) AND (grouping(segment) = 1 OR segment IS NOT NULL)
     AND (grouping(ship_mode) = 1 OR ship_mode IS NOT NULL) AND (grouping(category) = 1 OR category IS NOT NULL)
     AND (grouping(sub_category) = 1 OR sub_category IS NOT NULL) AND (grouping(discount) = 1 OR discount IS NOT NULL)
)
SELECT l.region, l.segment, l.ship_mode, l.category, l.sub_category, l.discount, l.lines,
       CAST(l.revenue AS DECIMAL(25,4)), CAST(l.profit AS DECIMAL(25,4))
FROM losing l WHERE NOT EXISTS (
  SELECT 1 FROM losing w
  WHERE coalesce(w.region = l.region, w.region IS NULL) AND coalesce(w.segment = l.segment, w.segment IS NULL)
    AND coalesce(w.ship_mode = l.ship_mode, w.ship_mode IS NULL)
    AND coalesce(w.category = l.category, w.category IS NULL)
    AND coalesce(w.sub_category = l.sub_category, w.sub_category IS NULL)
    AND coalesce(w.discount = l.discount, w.discount IS NULL)
    AND (w.region, w.segment, w.ship_mode, w.category, w.sub_category, w.discount)
        IS DISTINCT FROM (l.region, l.segment, l.ship_mode, l.category, l.sub_category, l.discount)
)
"""
