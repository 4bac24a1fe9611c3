"""Retail profitability reports over the warehouse star.

Revenue is the exact sum of ``sales`` and profit the exact sum of ``profit``
(both ``decimal(15,4)`` in the warehouse, so the sums are ``decimal(25,4)``);
the margin is ``round(100 * profit / revenue, 2)``, NULL on zero revenue.
All joins are inner.

Plan shape.  The item table is by far the largest and is skewed: one product
and one customer each carry about a tenth of the rows.  Every report therefore
aggregates the items *before* joining a dimension: per ``product_key`` for
product reports, per ``order_id`` for order-level reports, and per
``(customer_id, product_key)`` for customer-by-category reports.  Partial
(map-side) aggregation collapses the hot keys before any shuffle, and the joins
that follow see at most one row per key on each side.  Dimension joins are left
to Catalyst: a dimension below the broadcast threshold is broadcast, a larger
one is joined by sort-merge with AQE splitting skewed partitions.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.money import percent_of, profit_margin
from quarry.operators.ordered import asc, global_rank
from quarry.operators.topk import top_and_bottom, top_k
from quarry.session import materialize
from quarry.sources.tables import RetailStar, load_retail_star

MONEY = "decimal(25,4)"


def _money(name: str) -> "F.Column":
    return F.col(name).cast(MONEY).alias(name)


def _sums(sales: str = "sales", profit: str = "profit"):
    return [F.sum(sales).alias("revenue"), F.sum(profit).alias("profit")]


# ---------------------------------------------------------------- shared inputs


def product_totals(items: DataFrame) -> DataFrame:
    """Revenue and profit per product key (pre-aggregated items)."""
    return items.groupBy("product_key").agg(*_sums())


def product_level(star: RetailStar) -> DataFrame:
    """Per-product totals, shared when precomputed on the star."""
    if star.product_level is not None:
        return star.product_level
    return product_totals(star.items)


def order_totals(items: DataFrame) -> DataFrame:
    """Revenue and profit per order id (pre-aggregated items)."""
    return items.groupBy("order_id").agg(*_sums())


def order_level(star: RetailStar) -> DataFrame:
    """Per-order totals joined to their order's attributes (inner)."""
    if star.order_level is not None:
        return star.order_level
    return order_totals(star.items).join(star.orders, "order_id")


def with_order_level(star: RetailStar) -> RetailStar:
    """The star with its order-level totals materialised once, for several reports."""
    return replace(star, order_level=materialize(order_level(star)))


def with_shared_totals(star: RetailStar) -> RetailStar:
    """The star with order-level and product-level totals materialised once."""
    return replace(
        with_order_level(star), product_level=materialize(product_totals(star.items))
    )


def customer_totals(star: RetailStar) -> DataFrame:
    """Revenue and profit per customer id over items that have an order."""
    return (
        order_level(star)
        .groupBy("customer_id")
        .agg(*_sums("revenue", "profit"))
    )


def customer_product_totals(star: RetailStar) -> DataFrame:
    """Revenue and profit per (customer id, product key), items joined to orders."""
    return (
        star.items.select("order_id", "product_key", "sales", "profit")
        .join(star.orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", "product_key")
        .agg(*_sums())
    )


def customer_category_totals(star: RetailStar) -> DataFrame:
    """Revenue and profit per (customer id, category)."""
    return (
        customer_product_totals(star)
        .join(star.products.select("product_key", "category"), "product_key")
        .groupBy("customer_id", "category")
        .agg(*_sums("revenue", "profit"))
    )


def performance_by(totals: DataFrame, keys: list[str], margin: bool = True) -> DataFrame:
    """Group pre-aggregated totals by ``keys``: revenue, profit and margin."""
    out = totals.groupBy(*keys).agg(*_sums("revenue", "profit"))
    cols = [*keys, _money("revenue"), _money("profit")]
    out = out.select(*cols)
    if margin:
        out = out.withColumn("profit_margin", profit_margin())
    return out


# ---------------------------------------------------------------- reports


def kpi_summary(star: RetailStar) -> DataFrame:
    """One row: revenue, profit, margin and the number of orders that have items."""
    return (
        star.items.agg(
            F.sum("sales").alias("revenue"),
            F.sum("profit").alias("profit"),
            F.countDistinct("order_id").alias("total_orders"),
        )
        .withColumn("profit_margin", profit_margin())
        .select("revenue", "profit", "profit_margin", "total_orders")
    )


def monthly_performance(star: RetailStar) -> DataFrame:
    """Revenue and profit per ``yyyy-MM`` label of the order date, ascending."""
    return (
        order_level(star)
        .withColumn("month", F.date_format("order_date", "yyyy-MM"))
        .transform(lambda d: performance_by(d, ["month"], margin=False))
        .orderBy("month")
    )


def monthly_margin(star: RetailStar) -> DataFrame:
    """Revenue, profit and margin per first day of the month, ascending."""
    return (
        order_level(star)
        .withColumn("month_start", F.trunc("order_date", "month"))
        .transform(lambda d: performance_by(d, ["month_start"]))
        .orderBy("month_start")
    )


def category_totals(star: RetailStar) -> DataFrame:
    return product_level(star).join(
        star.products.select("product_key", "category"), "product_key"
    )


def category_performance(star: RetailStar) -> DataFrame:
    """Revenue, profit and margin per category, most profitable first."""
    return performance_by(category_totals(star), ["category"]).orderBy(
        F.col("profit").desc(), F.col("category")
    )


def subcategory_performance(star: RetailStar, category: str = "Furniture") -> DataFrame:
    """The same per sub-category of one category (exact match), by profit descending."""
    products = star.products.filter(F.col("category") == F.lit(category)).select(
        "product_key", "sub_category"
    )
    totals = product_level(star).join(products, "product_key")
    return performance_by(totals, ["sub_category"]).orderBy(
        F.col("profit").desc(), F.col("sub_category")
    )


def loss_making_categories(star: RetailStar) -> DataFrame:
    """Categories whose total profit is below zero, with that loss, worst first."""
    return (
        performance_by(category_totals(star), ["category"], margin=False)
        .filter(F.col("profit") < 0)
        .select("category", F.col("profit").alias("loss"))
        .orderBy("loss", "category")
    )


def category_profit_share(star: RetailStar) -> DataFrame:
    """Each category's profit and its percentage share of the total profit.

    The total is a scalar subquery over the per-category rows, computed once.
    """
    per_category = performance_by(category_totals(star), ["category"], margin=False)
    total = per_category.agg(F.sum("profit")).scalar()
    return per_category.select(
        "category", "profit", percent_of(F.col("profit"), total).alias("profit_share")
    ).orderBy(F.col("profit").desc(), "category")


def _customers_with_names(star: RetailStar) -> DataFrame:
    return customer_totals(star).join(
        star.customers.select("customer_id", "customer_name"), "customer_id"
    )


def customer_performance(star: RetailStar) -> DataFrame:
    """Per customer id: name, revenue, profit and margin (namesakes separate)."""
    return (
        _customers_with_names(star)
        .select("customer_id", "customer_name", _money("revenue"), _money("profit"))
        .withColumn("profit_margin", profit_margin())
    )


def customer_name_performance(star: RetailStar) -> DataFrame:
    """Per customer name (namesakes merged): revenue and profit."""
    return performance_by(_customers_with_names(star), ["customer_name"], margin=False)


def top_customers_by_revenue(star: RetailStar, k: int = 10) -> DataFrame:
    """The ``k`` customer ids with the highest revenue (ties by id), with name and margin."""
    return top_k(customer_performance(star), [F.col("revenue").desc(), F.col("customer_id")], k)


def top_customers_by_profit(star: RetailStar, k: int = 10) -> DataFrame:
    """The ``k`` customer ids with the highest profit (ties by id), with name and margin."""
    return top_k(customer_performance(star), [F.col("profit").desc(), F.col("customer_id")], k)


def top_loss_customers(star: RetailStar, k: int = 10) -> DataFrame:
    """The ``k`` customer ids with the largest loss (profit below zero), worst first."""
    losers = customer_performance(star).filter(F.col("profit") < 0)
    return top_k(losers, [F.col("profit").asc(), F.col("customer_id")], k)


def top_customer_names_by_revenue(star: RetailStar, k: int = 10) -> DataFrame:
    """Dashboard view: the ``k`` customer names with the highest revenue, namesakes merged."""
    return top_k(
        customer_name_performance(star), [F.col("revenue").desc(), F.col("customer_name")], k
    )


def top_customer_names_by_profit(star: RetailStar, k: int = 10) -> DataFrame:
    """Dashboard view: the ``k`` customer names with the highest profit, namesakes merged."""
    return top_k(
        customer_name_performance(star), [F.col("profit").desc(), F.col("customer_name")], k
    )


def top_loss_customer_names(star: RetailStar, k: int = 10) -> DataFrame:
    """Dashboard view: the ``k`` customer names with the largest loss, namesakes merged."""
    losers = customer_name_performance(star).filter(F.col("profit") < 0)
    return top_k(losers, [F.col("profit").asc(), F.col("customer_name")], k)


def unprofitable_customers(star: RetailStar) -> DataFrame:
    """Customer ids whose total profit over their items is below zero (no name lookup)."""
    return (
        customer_totals(star)
        .filter(F.col("profit") < 0)
        .select("customer_id", F.col("profit").cast(MONEY).alias("total_profit"))
    )


def _loser_category_totals(star: RetailStar) -> DataFrame:
    """``customer_category_totals`` of the unprofitable customers, from one pass over the items."""
    totals = materialize(customer_product_totals(star))
    losers = totals.groupBy("customer_id").agg(F.sum("profit").alias("profit")).filter("profit < 0")
    return (
        totals.join(losers.select("customer_id"), "customer_id", "left_semi")
        .join(star.products.select("product_key", "category"), "product_key")
        .groupBy("customer_id", "category")
        .agg(*_sums("revenue", "profit"))
    )


def unprofitable_customer_categories(star: RetailStar) -> DataFrame:
    """For unprofitable customers: revenue, profit, margin per name and category.

    Customers are chosen by id, then grouped by name, so unprofitable namesakes
    merge while a profitable namesake's items stay out.
    """
    names = star.customers.select("customer_id", "customer_name")
    pairs = _loser_category_totals(star).join(names, "customer_id")
    return performance_by(pairs, ["customer_name", "category"]).orderBy(
        "profit", "customer_name", "category"
    )


def customer_loss_attribution(star: RetailStar) -> DataFrame:
    """Per unprofitable customer: totals, summed category losses and their count."""
    per_customer = _loser_category_totals(star).groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum(F.when(F.col("profit") < 0, F.col("profit")).otherwise(F.lit(0))).alias(
            "category_loss"
        ),
        F.count_if(F.col("profit") < 0).alias("loss_categories"),
    )
    return (
        per_customer.join(star.customers.select("customer_id", "customer_name"), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            _money("revenue"),
            _money("profit"),
            _money("category_loss"),
            F.col("loss_categories").cast("bigint"),
        )
        .orderBy("profit", "customer_id")
    )


def customer_loss_rank(star: RetailStar, **range_options) -> DataFrame:
    """Unprofitable customers ranked by profit ascending; equal profits share a rank.

    The rank is computed over the whole set without a single-partition window
    (see ``quarry.operators.ordered.global_rank``); the unprofitable customers
    are materialised first because ranking reads them several times.
    """
    losers = materialize(
        customer_performance(star)
        .filter(F.col("profit") < 0)
        .select("customer_id", "customer_name", "revenue", "profit")
    )
    ranked = global_rank(losers, [asc("profit")], "loss_rank", **range_options)
    return ranked.select(
        "customer_id", "customer_name", "revenue", "profit", F.col("loss_rank").cast("int")
    ).orderBy("loss_rank", "customer_id")


def loss_making_customer_categories(star: RetailStar) -> DataFrame:
    """Every (customer id, category) pair with negative profit, worst first."""
    pairs = (
        customer_category_totals(star)
        .filter(F.col("profit") < 0)
        .join(star.customers.select("customer_id", "customer_name"), "customer_id")
    )
    return (
        pairs.select(
            "customer_id", "customer_name", "category", _money("revenue"), _money("profit")
        )
        .withColumn("profit_margin", profit_margin())
        .orderBy("profit", "customer_id", "category")
    )


def orders_by_category(star: RetailStar) -> DataFrame:
    """Distinct orders holding at least one item of each category."""
    return (
        star.items.select("order_id", "product_key")
        .join(star.products.select("product_key", "category"), "product_key")
        .groupBy("category")
        .agg(F.countDistinct("order_id").alias("total_orders"))
        .orderBy(F.col("total_orders").desc(), "category")
    )


def orders_by(star: RetailStar, key: str) -> DataFrame:
    """Distinct orders per order attribute, orders without items included."""
    return (
        star.orders.groupBy(key)
        .agg(F.countDistinct("order_id").alias("total_orders"))
        .orderBy(F.col("total_orders").desc(), key)
    )


def orders_by_region(star: RetailStar) -> DataFrame:
    """Distinct orders per sales region, orders without items included."""
    return orders_by(star, "region")


def orders_by_state(star: RetailStar) -> DataFrame:
    """Distinct orders per state, orders without items included."""
    return orders_by(star, "state")


def top_states_by_orders(star: RetailStar, k: int = 10) -> DataFrame:
    """The ``k`` states with the most distinct orders (ties by state)."""
    per_state = star.orders.groupBy("state").agg(
        F.countDistinct("order_id").alias("total_orders")
    )
    return top_k(per_state, [F.col("total_orders").desc(), F.col("state")], k)


def top_customers_by_orders(star: RetailStar, k: int = 10) -> DataFrame:
    """Customer names with the most distinct orders; namesakes count together.

    Orders are first counted per customer id (map-side combine collapses the
    hot customer), then summed per name: an order id belongs to one customer,
    so per-id distinct counts add up to the per-name distinct count.
    """
    per_customer = star.orders.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("n")
    )
    per_name = (
        per_customer.join(star.customers.select("customer_id", "customer_name"), "customer_id")
        .groupBy("customer_name")
        .agg(F.sum("n").cast("bigint").alias("total_orders"))
    )
    return top_k(per_name, [F.col("total_orders").desc(), F.col("customer_name")], k)


def region_performance(star: RetailStar) -> DataFrame:
    """Revenue, profit and margin per sales region, most profitable first."""
    return performance_by(order_level(star), ["region"]).orderBy(
        F.col("profit").desc(), "region"
    )


def state_performance(star: RetailStar) -> DataFrame:
    """Revenue, profit and margin per state, most profitable first."""
    return performance_by(order_level(star), ["state"]).orderBy(
        F.col("profit").desc(), "state"
    )


def state_profit_extremes(star: RetailStar, k: int = 5) -> DataFrame:
    """The k most and k least profitable states, each once, profit ascending."""
    states = performance_by(order_level(star), ["state"])
    return top_and_bottom(states, "profit", "state", k).orderBy("profit", "state")


def approx_customer_revenue_quantiles(star: RetailStar, accuracy: int = 10000) -> DataFrame:
    """Deciles 1..9 of revenue per customer (approximate, mergeable sketch).

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most ``1 / accuracy`` of the number of customers.
    """
    per_customer = customer_totals(star).select(F.col("revenue").cast(MONEY).alias("revenue"))
    fractions = [d / 10 for d in range(1, 10)]
    stats = per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("revenue", fractions, accuracy).alias("__q"),
    )
    return stats.select(
        "customers", F.posexplode(F.coalesce("__q", F.array().cast("array<decimal(25,4)>")))
    ).select(
        (F.col("pos") + 1).cast("int").alias("decile"),
        "customers",
        F.col("col").cast(MONEY).alias("value"),
    )


def monthly_category_performance(star: RetailStar) -> DataFrame:
    """Revenue, profit and margin per month and product category.

    Shows in which months each category's discounts start to cost money.
    Items are pre-aggregated per (order, product) before the joins.
    """
    lines = (
        star.items.groupBy("order_id", "product_key")
        .agg(*_sums())
        .join(star.orders.select("order_id", "order_date"), "order_id")
        .join(star.products.select("product_key", "category"), "product_key")
        .withColumn("month_start", F.trunc("order_date", "month"))
    )
    return performance_by(lines, ["month_start", "category"]).orderBy("month_start", "category")


def shipping_delay_by_mode(star: RetailStar) -> DataFrame:
    """Days from order to shipment per ship mode and region.

    Orders count, mean and longest delay in days, and the share shipped on the
    order day; every order counts, with or without items.
    """
    days = F.datediff(F.col("ship_date"), F.col("order_date"))
    return (
        star.orders.groupBy("ship_mode", "region")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(days).alias("mean_days"),
            F.max(days).cast("int").alias("max_days"),
            (F.count_if(days == 0) / F.count(F.lit(1))).alias("same_day_share"),
        )
        .orderBy("ship_mode", "region")
    )


def discount_profitability(star: RetailStar) -> DataFrame:
    """Lines, revenue, profit and the share of loss-making lines per sub-category
    and discount rate, to see from which discount each sub-category loses money.

    Items are pre-aggregated per (product, discount) before the product join.
    """
    per_product = star.items.groupBy("product_key", "discount").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
        *_sums(),
    )
    joined = per_product.join(star.products.select("product_key", "sub_category"), "product_key")
    return (
        joined.groupBy("sub_category", "discount")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("loss_lines").cast("bigint").alias("loss_lines"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("profit").cast(MONEY).alias("profit"),
        )
        .withColumn("loss_share", F.col("loss_lines") / F.col("lines"))
        .withColumn("profit_margin", profit_margin())
        .orderBy("sub_category", "discount")
    )


# ---------------------------------------------------------------- jobs


def kpi_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_summary(load_retail_star(spark, base_dir))


def monthly_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_performance(load_retail_star(spark, base_dir))


def monthly_margin_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_margin(load_retail_star(spark, base_dir))


def category_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_performance(load_retail_star(spark, base_dir))


def subcategory_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return subcategory_performance(load_retail_star(spark, base_dir))


def loss_making_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return loss_making_categories(load_retail_star(spark, base_dir))


def category_profit_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_profit_share(load_retail_star(spark, base_dir))


def top_customers_by_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers_by_revenue(load_retail_star(spark, base_dir))


def top_customers_by_profit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers_by_profit(load_retail_star(spark, base_dir))


def top_loss_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_loss_customers(load_retail_star(spark, base_dir))


def top_customer_names_by_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customer_names_by_revenue(load_retail_star(spark, base_dir))


def top_customer_names_by_profit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customer_names_by_profit(load_retail_star(spark, base_dir))


def top_loss_customer_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_loss_customer_names(load_retail_star(spark, base_dir))


def unprofitable_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unprofitable_customers(load_retail_star(spark, base_dir))


def unprofitable_customer_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unprofitable_customer_categories(load_retail_star(spark, base_dir))


def customer_loss_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_loss_attribution(load_retail_star(spark, base_dir))


def customer_loss_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_loss_rank(load_retail_star(spark, base_dir))


def loss_making_customer_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return loss_making_customer_categories(load_retail_star(spark, base_dir))


def orders_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_by_category(load_retail_star(spark, base_dir))


def orders_by_region_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_by_region(load_retail_star(spark, base_dir))


def orders_by_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_by_state(load_retail_star(spark, base_dir))


def top_states_by_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_states_by_orders(load_retail_star(spark, base_dir))


def top_customers_by_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers_by_orders(load_retail_star(spark, base_dir))


def region_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_performance(load_retail_star(spark, base_dir))


def state_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_performance(load_retail_star(spark, base_dir))


def approx_customer_revenue_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_customer_revenue_quantiles(load_retail_star(spark, base_dir))


def monthly_category_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_category_performance(load_retail_star(spark, base_dir))


def shipping_delay_by_mode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shipping_delay_by_mode(load_retail_star(spark, base_dir))


def discount_profitability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return discount_profitability(load_retail_star(spark, base_dir))


def state_profit_extremes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_profit_extremes(load_retail_star(spark, base_dir))


# ---------------------------------------------------------------- the same queries in SQL
# Plain SQL statements of the reports over the tables registered as views under
# their own names.  The tests run them on DuckDB and compare with the Spark jobs.

# 100 * p / r rounded half away from zero to 2 places, in exact integer
# arithmetic on the 4-place decimals (SQL engines often divide decimals in
# floating point, which can flip a half-way case).
_MARGIN = (
    "CAST(CASE WHEN ({r}) = 0 THEN NULL ELSE CAST("
    "sign(CAST(({p}) * 10000 AS HUGEINT)) * sign(CAST(({r}) * 10000 AS HUGEINT)) * "
    "((20000 * abs(CAST(({p}) * 10000 AS HUGEINT)) + abs(CAST(({r}) * 10000 AS HUGEINT))) "
    "// (2 * abs(CAST(({r}) * 10000 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 END "
    "AS DECIMAL(10,2))"
)

KPI_SUMMARY_SQL = f"""
SELECT CAST(SUM(sales) AS DECIMAL(25,4)) AS revenue,
       CAST(SUM(profit) AS DECIMAL(25,4)) AS profit,
       {_MARGIN.format(p="SUM(profit)", r="SUM(sales)")} AS profit_margin,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders
FROM store_order_items
"""

MONTHLY_PERFORMANCE_SQL = """
SELECT strftime(o.order_date, '%Y-%m') AS month,
       CAST(SUM(i.sales) AS DECIMAL(25,4)) AS revenue,
       CAST(SUM(i.profit) AS DECIMAL(25,4)) AS profit
FROM store_order_items i JOIN store_orders o ON i.order_id = o.order_id
GROUP BY 1 ORDER BY 1
"""

MONTHLY_MARGIN_SQL = f"""
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start,
       CAST(SUM(i.sales) AS DECIMAL(25,4)) AS revenue,
       CAST(SUM(i.profit) AS DECIMAL(25,4)) AS profit,
       {_MARGIN.format(p="SUM(i.profit)", r="SUM(i.sales)")} AS profit_margin
FROM store_order_items i JOIN store_orders o ON i.order_id = o.order_id
GROUP BY 1 ORDER BY 1
"""

CATEGORY_PERFORMANCE_SQL = f"""
SELECT p.category,
       CAST(SUM(i.sales) AS DECIMAL(25,4)) AS revenue,
       CAST(SUM(i.profit) AS DECIMAL(25,4)) AS profit,
       {_MARGIN.format(p="SUM(i.profit)", r="SUM(i.sales)")} AS profit_margin
FROM store_order_items i JOIN store_products p ON i.product_key = p.product_key
GROUP BY p.category ORDER BY profit DESC
"""

SUBCATEGORY_PERFORMANCE_SQL = f"""
SELECT p.sub_category,
       CAST(SUM(i.sales) AS DECIMAL(25,4)) AS revenue,
       CAST(SUM(i.profit) AS DECIMAL(25,4)) AS profit,
       {_MARGIN.format(p="SUM(i.profit)", r="SUM(i.sales)")} AS profit_margin
FROM store_order_items i JOIN store_products p ON i.product_key = p.product_key
WHERE p.category = 'Furniture'
GROUP BY p.sub_category ORDER BY profit DESC
"""

LOSS_MAKING_CATEGORIES_SQL = """
SELECT p.category, CAST(SUM(i.profit) AS DECIMAL(25,4)) AS loss
FROM store_order_items i JOIN store_products p ON i.product_key = p.product_key
GROUP BY p.category HAVING SUM(i.profit) < 0 ORDER BY loss
"""

CATEGORY_PROFIT_SHARE_SQL = f"""
WITH c AS (
  SELECT p.category, SUM(i.profit) AS profit
  FROM store_order_items i JOIN store_products p ON i.product_key = p.product_key
  GROUP BY p.category
), t AS (SELECT SUM(profit) AS total FROM c)
SELECT c.category, CAST(c.profit AS DECIMAL(25,4)) AS profit,
       {_MARGIN.format(p="c.profit", r="t.total")} AS profit_share
FROM c CROSS JOIN t ORDER BY profit DESC
"""

_CUSTOMER_TOTALS = """
  SELECT o.customer_id, SUM(i.sales) AS revenue, SUM(i.profit) AS profit
  FROM store_order_items i JOIN store_orders o ON i.order_id = o.order_id
  GROUP BY o.customer_id
"""

_CUSTOMER_SELECT = f"""
SELECT c.customer_id, c.customer_name,
       CAST(t.revenue AS DECIMAL(25,4)) AS revenue,
       CAST(t.profit AS DECIMAL(25,4)) AS profit,
       {_MARGIN.format(p="t.profit", r="t.revenue")} AS profit_margin
FROM ({_CUSTOMER_TOTALS}) t JOIN store_customers c ON c.customer_id = t.customer_id
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = (
    _CUSTOMER_SELECT + "ORDER BY revenue DESC, customer_id LIMIT 10"
)
TOP_CUSTOMERS_BY_PROFIT_SQL = _CUSTOMER_SELECT + "ORDER BY profit DESC, customer_id LIMIT 10"
TOP_LOSS_CUSTOMERS_SQL = (
    _CUSTOMER_SELECT + "WHERE t.profit < 0 ORDER BY profit, customer_id LIMIT 10"
)

_NAME_TOTALS = f"""
SELECT c.customer_name,
       CAST(SUM(t.revenue) AS DECIMAL(25,4)) AS revenue,
       CAST(SUM(t.profit) AS DECIMAL(25,4)) AS profit
FROM ({_CUSTOMER_TOTALS}) t JOIN store_customers c ON c.customer_id = t.customer_id
GROUP BY c.customer_name
"""

TOP_CUSTOMER_NAMES_BY_REVENUE_SQL = _NAME_TOTALS + "ORDER BY revenue DESC, customer_name LIMIT 10"
TOP_CUSTOMER_NAMES_BY_PROFIT_SQL = _NAME_TOTALS + "ORDER BY profit DESC, customer_name LIMIT 10"
TOP_LOSS_CUSTOMER_NAMES_SQL = (
    _NAME_TOTALS + "HAVING SUM(t.profit) < 0 ORDER BY profit, customer_name LIMIT 10"
)

UNPROFITABLE_CUSTOMERS_SQL = f"""
SELECT customer_id, CAST(profit AS DECIMAL(25,4)) AS total_profit
FROM ({_CUSTOMER_TOTALS}) t WHERE profit < 0
"""

_PAIRS = """
  SELECT o.customer_id, p.category, SUM(i.sales) AS revenue, SUM(i.profit) AS profit
  FROM store_order_items i
  JOIN store_orders o ON i.order_id = o.order_id
  JOIN store_products p ON i.product_key = p.product_key
  GROUP BY o.customer_id, p.category
"""

UNPROFITABLE_CUSTOMER_CATEGORIES_SQL = f"""
SELECT c.customer_name, x.category,
       CAST(SUM(x.revenue) AS DECIMAL(25,4)) AS revenue,
       CAST(SUM(x.profit) AS DECIMAL(25,4)) AS profit,
       {_MARGIN.format(p="SUM(x.profit)", r="SUM(x.revenue)")} AS profit_margin
FROM ({_PAIRS}) x JOIN store_customers c ON c.customer_id = x.customer_id
WHERE x.customer_id IN (SELECT customer_id FROM ({_CUSTOMER_TOTALS}) t WHERE profit < 0)
GROUP BY c.customer_name, x.category ORDER BY profit
"""

CUSTOMER_LOSS_ATTRIBUTION_SQL = f"""
SELECT c.customer_id, c.customer_name,
       CAST(SUM(x.revenue) AS DECIMAL(25,4)) AS revenue,
       CAST(SUM(x.profit) AS DECIMAL(25,4)) AS profit,
       CAST(SUM(CASE WHEN x.profit < 0 THEN x.profit ELSE 0 END) AS DECIMAL(25,4)) AS category_loss,
       CAST(COUNT(*) FILTER (WHERE x.profit < 0) AS BIGINT) AS loss_categories
FROM ({_PAIRS}) x JOIN store_customers c ON c.customer_id = x.customer_id
WHERE x.customer_id IN (SELECT customer_id FROM ({_CUSTOMER_TOTALS}) t WHERE profit < 0)
GROUP BY c.customer_id, c.customer_name ORDER BY profit
"""

CUSTOMER_LOSS_RANK_SQL = f"""
SELECT c.customer_id, c.customer_name,
       CAST(t.revenue AS DECIMAL(25,4)) AS revenue,
       CAST(t.profit AS DECIMAL(25,4)) AS profit,
       CAST(RANK() OVER (ORDER BY t.profit) AS INTEGER) AS loss_rank
FROM ({_CUSTOMER_TOTALS}) t JOIN store_customers c ON c.customer_id = t.customer_id
WHERE t.profit < 0 ORDER BY loss_rank
"""

LOSS_MAKING_CUSTOMER_CATEGORIES_SQL = f"""
SELECT c.customer_id, c.customer_name, x.category,
       CAST(x.revenue AS DECIMAL(25,4)) AS revenue,
       CAST(x.profit AS DECIMAL(25,4)) AS profit,
       {_MARGIN.format(p="x.profit", r="x.revenue")} AS profit_margin
FROM ({_PAIRS}) x JOIN store_customers c ON c.customer_id = x.customer_id
WHERE x.profit < 0 ORDER BY profit
"""

ORDERS_BY_CATEGORY_SQL = """
SELECT p.category, CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS total_orders
FROM store_order_items i JOIN store_products p ON i.product_key = p.product_key
GROUP BY p.category ORDER BY total_orders DESC
"""

ORDERS_BY_REGION_SQL = """
SELECT region, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders
FROM store_orders GROUP BY region ORDER BY total_orders DESC
"""

ORDERS_BY_STATE_SQL = """
SELECT state, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders
FROM store_orders GROUP BY state ORDER BY total_orders DESC
"""

TOP_STATES_BY_ORDERS_SQL = """
SELECT state, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders
FROM store_orders GROUP BY state ORDER BY total_orders DESC, state LIMIT 10
"""

TOP_CUSTOMERS_BY_ORDERS_SQL = """
SELECT c.customer_name, CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders
FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_name ORDER BY total_orders DESC, customer_name LIMIT 10
"""

_GEO = """
SELECT o.{key},
       CAST(SUM(i.sales) AS DECIMAL(25,4)) AS revenue,
       CAST(SUM(i.profit) AS DECIMAL(25,4)) AS profit,
       {margin} AS profit_margin
FROM store_order_items i JOIN store_orders o ON i.order_id = o.order_id
GROUP BY o.{key}
"""

_ITEM_MARGIN = _MARGIN.format(p="SUM(i.profit)", r="SUM(i.sales)")
REGION_PERFORMANCE_SQL = _GEO.format(key="region", margin=_ITEM_MARGIN) + "ORDER BY profit DESC"
STATE_PERFORMANCE_SQL = _GEO.format(key="state", margin=_ITEM_MARGIN) + "ORDER BY profit DESC"

STATE_PROFIT_EXTREMES_SQL = f"""
WITH s AS ({_GEO.format(key="state", margin=_ITEM_MARGIN)})
SELECT * FROM (
  (SELECT * FROM s ORDER BY profit DESC, state LIMIT 5)
  UNION
  (SELECT * FROM s ORDER BY profit ASC, state LIMIT 5)
) ORDER BY profit
"""

MONTHLY_CATEGORY_PERFORMANCE_SQL = f"""
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, p.category,
       CAST(SUM(i.sales) AS DECIMAL(25,4)) AS revenue,
       CAST(SUM(i.profit) AS DECIMAL(25,4)) AS profit,
       {_MARGIN.format(p="SUM(i.profit)", r="SUM(i.sales)")} AS profit_margin
FROM store_order_items i
JOIN store_orders o ON i.order_id = o.order_id
JOIN store_products p ON i.product_key = p.product_key
GROUP BY 1, 2 ORDER BY 1, 2
"""

SHIPPING_DELAY_BY_MODE_SQL = """
SELECT ship_mode, region, CAST(COUNT(*) AS BIGINT) AS orders,
       AVG(CAST(ship_date - order_date AS DOUBLE)) AS mean_days,
       CAST(MAX(ship_date - order_date) AS INTEGER) AS max_days,
       CAST(COUNT(*) FILTER (WHERE ship_date = order_date) AS DOUBLE) / COUNT(*) AS same_day_share
FROM store_orders GROUP BY ship_mode, region ORDER BY ship_mode, region
"""

DISCOUNT_PROFITABILITY_SQL = f"""
SELECT p.sub_category, i.discount,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE i.profit < 0) AS BIGINT) AS loss_lines,
       CAST(SUM(i.sales) AS DECIMAL(25,4)) AS revenue,
       CAST(SUM(i.profit) AS DECIMAL(25,4)) AS profit,
       CAST(COUNT(*) FILTER (WHERE i.profit < 0) AS DOUBLE) / COUNT(*) AS loss_share,
       {_MARGIN.format(p="SUM(i.profit)", r="SUM(i.sales)")} AS profit_margin
FROM store_order_items i JOIN store_products p ON i.product_key = p.product_key
GROUP BY p.sub_category, i.discount ORDER BY 1, 2
"""
