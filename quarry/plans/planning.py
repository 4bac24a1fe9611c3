"""Retail reports that prepare a decision: stock, discount limits, ranges and bundles.

Lines are summed per order, product or discount before they meet another
table, so the best-selling product is a few rows by the time it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.money import double_to_decimal
from quarry.operators.ordered import asc, with_prefix_sums
from quarry.plans.retail import MONEY, order_level, product_level
from quarry.plans.warehouse import latest_lines, load_staging_rows
from quarry.session import materialize
from quarry.sources.tables import RetailStar, load_retail_star, read_table


def state_seasonality(star: RetailStar) -> DataFrame:
    """Revenue per state and calendar month, and its ratio to the state's mean month.

    The span runs from the first to the last month with a sold item; months
    without sales count as zero.
    """
    start = F.trunc("order_date", "month").alias("start")
    monthly = materialize(order_level(star).groupBy("state", start).agg(F.sum("revenue").alias("revenue")))
    first, last = monthly.agg(F.min("start"), F.max("start")).first()
    if first is None:
        span = range(0)
    else:
        span = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    years = {m: sum(1 for at in span if at % 12 == m - 1) for m in range(1, 13)}
    months = [m for m in years if years[m]] or [1]
    per_state = monthly.groupBy("state").agg(
        F.sum("revenue").cast("double").alias("total"),
        *[F.sum(F.when(F.month("start") == m, F.col("revenue"))).alias(f"m{m}") for m in months],
    )
    rows = [
        F.struct(
            F.lit(m).alias("month"),
            F.lit(years[m]).alias("years"),
            F.coalesce(F.col(f"m{m}"), F.lit(0)).cast(MONEY).alias("revenue"),
        )
        for m in months
    ]
    mean = F.nullif("total", F.lit(0.0)) / F.lit(len(span))
    return per_state.select("state", mean.alias("mean"), F.explode(F.array(*rows)).alias("r")).select(
        "state", "r.*", (F.col("r.revenue").cast("double") / F.col("r.years") / F.col("mean")).alias("seasonal_index")
    )


def discount_cap_effect(star: RetailStar) -> DataFrame:
    """Revenue and profit of each sub-category had no discount exceeded a cap.

    Every discount given in the sub-category is tried as the cap.  Lines above
    it are repriced at the same quantity and cost.  Discounts have four decimal
    places, so a sub-category has at most some ten thousand rows to sum over.
    """
    group = ["category", "sub_category"]
    given = (
        star.items.groupBy("product_key", "discount")
        .agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
        .join(star.products.select("product_key", *group), "product_key")
        .groupBy(*group, "discount")
        .agg(*[F.sum(c).alias(c) for c in ("lines", "sales", "profit")])
    )
    whole = Window.partitionBy(*group)
    above = whole.orderBy(F.desc("discount")).rowsBetween(Window.unboundedPreceding, -1)
    cap, partial = F.col("discount").cast("double"), F.col("discount") < 1
    undiscounted = F.when(partial, F.col("sales").cast("double") / (1 - cap))

    def over_cap(value):
        return F.coalesce(F.sum(F.when(partial, value)).over(above), F.lit(0))

    gain = (1 - cap) * over_cap(undiscounted) - over_cap(F.col("sales")).cast("double")
    return given.select(
        *group,
        F.col("discount").alias("discount_cap"),
        over_cap(F.col("lines")).cast("bigint").alias("lines_repriced"),
        (F.sum("sales").over(whole).cast("double") + gain).alias("revenue"),
        (F.sum("profit").over(whole).cast("double") + gain).alias("profit"),
    )


def product_pruning_plan(star: RetailStar) -> DataFrame:
    """Loss-making products by sub-category, worst first, and the profit left without them."""
    group = F.struct("category", "sub_category").alias("group")
    totals = materialize(
        product_level(star).join(star.products.select("product_key", "product_name", group), "product_key")
    )
    losers = totals.filter("profit < 0").select("*", "group.*")
    order = [asc("category"), asc("sub_category"), asc("profit"), asc("product_key")]
    placed = materialize(with_prefix_sums(losers, order, {"before": F.lit(1), "lost": F.col("profit")}))
    # What stood before a group's first product is not part of the group.
    start = placed.groupBy("group").agg(F.min("before").alias("first"), F.max("lost").alias("lost_earlier"))
    profits = totals.groupBy("group").agg(F.sum("profit").alias("group_profit"))
    left = F.col("group_profit") - (F.col("lost") - F.col("lost_earlier")) - F.col("profit")
    return placed.join(start.join(profits, "group"), "group").select(
        "product_key",
        "product_name",
        "category",
        "sub_category",
        F.col("revenue").cast(MONEY),
        F.col("profit").cast(MONEY),
        (F.col("before") - F.col("first") + 1).cast("bigint").alias("prune_rank"),
        left.cast(MONEY).alias("profit_after_pruning"),
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with their lift over chance."""
    baskets = materialize(items.select("order_id", "product_key").distinct())
    orders = baskets.select("order_id").distinct().count()
    held = baskets.groupBy("product_key").agg(F.count("*").alias("orders"))
    pairs = (
        baskets.toDF("order_id", "product_key_a")
        .join(baskets.toDF("order_id", "product_key_b"), "order_id")
        .filter("product_key_a < product_key_b")
        .groupBy("product_key_a", "product_key_b")
        .agg(F.count("*").alias("orders_together"))
    )
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(held.toDF("product_key_a", "orders_a"), "product_key_a")
        .join(held.toDF("product_key_b", "orders_b"), "product_key_b")
        .select(
            "product_key_a", "product_key_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together") * F.lit(float(orders)) / chance).alias("lift"),
        )
    )


def staging_line_changes(star: RetailStar, loaded: DataFrame) -> DataFrame:
    """Every value of a staging line that differs from the warehouse line with its row_id."""
    staged = latest_lines(loaded)
    lines = (
        star.items.join(staged.select("row_id"), "row_id", "left_semi")
        .join(star.orders, "order_id", "left")
        .join(star.customers, "customer_id", "left")
        .join(star.products, "product_key", "left")
    )

    def text(side: str, column: str):
        value = F.col(f"{side}.{column}")
        if column in ("sales", "profit", "discount"):
            value = double_to_decimal(value, 15, 4)
        return value.cast("string")

    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                text("w", c).alias("warehouse_value"),
                text("s", c).alias("staging_value"),
            )
            for c in staged.columns
            if c != "row_id"
        ]
    )
    both = lines.alias("w").join(staged.alias("s"), F.col("w.row_id") == F.col("s.row_id"))
    return (
        both.select(F.col("s.row_id").alias("row_id"), F.explode(changes).alias("c"))
        .select("row_id", "c.*")
        .filter(~F.col("warehouse_value").eqNullSafe(F.col("staging_value")))
    )


# ---------------------------------------------------------------- jobs


def state_seasonality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_seasonality(load_retail_star(spark, base_dir))


def discount_cap_effect_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return discount_cap_effect(load_retail_star(spark, base_dir))


def product_pruning_plan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_pruning_plan(load_retail_star(spark, base_dir))


def products_bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_bought_together(read_table(spark, base_dir, "store_order_items"))


def staging_line_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    loaded = load_staging_rows(read_table(spark, base_dir, "store_staging_rows")).loaded
    return staging_line_changes(load_retail_star(spark, base_dir), loaded)


STATE_SEASONALITY_SQL = """
WITH sold AS (
  SELECT state, order_date, sales FROM store_order_items JOIN store_orders USING (order_id)
), span AS (
  SELECT unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)),
                                INTERVAL 1 MONTH)) AS start FROM sold
), months AS (
  SELECT month(start) AS m, count(*) AS years FROM span GROUP BY 1
)
SELECT s.state, CAST(m AS INT), CAST(years AS INT),
       CAST(coalesce(sum(sales) FILTER (month(order_date) = m), 0) AS DECIMAL(25,4)),
       coalesce(sum(sales) FILTER (month(order_date) = m), 0)::DOUBLE / years
         / (nullif(sum(sales), 0)::DOUBLE / (SELECT count(*) FROM span))
FROM sold s, months GROUP BY s.state, m, years
"""

DISCOUNT_CAP_EFFECT_SQL = """
WITH lines AS (
  SELECT category, sub_category, discount, sales::DOUBLE AS sales, profit::DOUBLE AS profit
  FROM store_order_items JOIN store_products USING (product_key)
), caps AS (SELECT DISTINCT category, sub_category, discount AS cap FROM lines), priced AS (
  SELECT *, discount > cap AND discount < 1 AS over,
         CASE WHEN over THEN sales * (1 - cap::DOUBLE) / (1 - discount::DOUBLE) ELSE sales END AS repriced
  FROM lines JOIN caps USING (category, sub_category)
)
SELECT category, sub_category, cap, count(*) FILTER (over), sum(repriced), sum(profit + repriced - sales)
FROM priced GROUP BY ALL
"""

PRODUCT_PRUNING_PLAN_SQL = """
WITH totals AS (
  SELECT product_key, product_name, category, sub_category, sum(sales) AS revenue, sum(profit) AS profit
  FROM store_order_items JOIN store_products USING (product_key) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER worst AS prune_rank,
         sum(profit) OVER (PARTITION BY category, sub_category) - sum(profit) OVER worst AS left_over
  FROM totals WINDOW worst AS (PARTITION BY category, sub_category ORDER BY profit, product_key)
)
SELECT product_key, product_name, category, sub_category, CAST(revenue AS DECIMAL(25,4)),
       CAST(profit AS DECIMAL(25,4)), prune_rank, CAST(left_over AS DECIMAL(25,4))
FROM ranked WHERE profit < 0
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_key FROM store_order_items),
     h AS (SELECT product_key, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_key, y.product_key, count(*), hx.n, hy.n,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (hx.n::DOUBLE * hy.n)
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_key < y.product_key
JOIN h hx ON hx.product_key = x.product_key JOIN h hy ON hy.product_key = y.product_key
GROUP BY x.product_key, y.product_key, hx.n, hy.n
"""
