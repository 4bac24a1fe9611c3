"""When payments by installment bring in the marketplace's money."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.marketplace import purchase_date
from quarry.sources.tables import Marketplace, load_marketplace


def _money(cents: Column) -> Column:
    return (F.coalesce(cents, F.lit(0)).cast("decimal(22,0)") * F.lit(Decimal("0.01"))).cast("decimal(25,2)")


def installment_cash_plan(shop: Marketplace) -> DataFrame:
    """The parts of delivered orders' payments due in each month, and what is still owed after it.

    A payment falls due in equal monthly parts of whole cents from the month
    of purchase on; the first part also carries the cents left over.  Payments
    are summed by month of purchase and number of parts before they are spread,
    so the spreading works on a few rows a month.
    """
    delivered = shop.orders.filter("order_status = 'delivered'").select(
        "order_id", F.trunc(purchase_date(), "month").alias("bought")
    )
    payments = (
        shop.payments.distinct()
        .join(delivered.filter("bought IS NOT NULL"), "order_id")
        .select(
            "bought",
            F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1)).alias("parts"),
            (F.coalesce("payment_value", F.lit(0)) * 100).cast("bigint").alias("cents"),
        )
        .withColumn("left_over", F.pmod("cents", "parts"))
    )
    sums = payments.groupBy("bought", "parts").agg(
        F.count("*").alias("payments"),
        F.sum("cents").alias("cents"),
        F.sum("left_over").alias("left_over"),
        F.sum(F.expr("(cents - left_over) DIV parts")).alias("part"),
    )
    spread = sums.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("later")).select(
        F.add_months("bought", F.col("later")).alias("month_start"),
        "payments",
        (F.col("part") + F.when(F.col("later") == 0, F.col("left_over")).otherwise(0)).alias("due"),
        F.when(F.col("later") == 0, F.col("cents")).otherwise(0).alias("sold"),
    )
    monthly = spread.groupBy("month_start").agg(
        F.sum("payments").alias("payments"), F.sum("due").alias("due"), F.sum("sold").alias("sold")
    )
    months = monthly.agg(
        F.expr("explode(sequence(min(month_start), max(month_start), interval 1 month))").alias("month_start")
    )
    # One row a month, whatever the number of payments.
    so_far = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(monthly, "month_start", "left").select(
        "month_start",
        F.coalesce("payments", F.lit(0)).alias("parts_due"),
        _money(F.col("due")).alias("amount_due"),
        _money(F.sum("sold").over(so_far) - F.sum("due").over(so_far)).alias("still_owed"),
    )


def installment_cash_plan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return installment_cash_plan(load_marketplace(spark, base_dir))


INSTALLMENT_CASH_PLAN_SQL = """
WITH payments AS (
  SELECT date_trunc('month', CAST(order_purchase_timestamp AS TIMESTAMP)) AS bought,
         greatest(coalesce(payment_installments, 1), 1) AS n, CAST(coalesce(payment_value, 0) * 100 AS BIGINT) AS cents
  FROM (SELECT DISTINCT * FROM shop_payments) JOIN shop_orders USING (order_id)
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
), parts AS (
  SELECT bought, bought + to_months(CAST(k AS INT)) AS due, cents // n + CASE k WHEN 0 THEN cents % n ELSE 0 END AS part
  FROM payments, LATERAL (SELECT unnest(range(n)) AS k)
), months AS (
  SELECT unnest(generate_series((SELECT min(bought) FROM parts), (SELECT max(due) FROM parts), INTERVAL 1 MONTH)) AS m
)
SELECT CAST(m AS DATE), count(*) FILTER (due = m), CAST(coalesce(sum(part) FILTER (due = m), 0) / 100 AS DECIMAL(25,2)),
       CAST(coalesce(sum(part) FILTER (due > m), 0) / 100 AS DECIMAL(25,2))
FROM months LEFT JOIN parts ON bought <= m GROUP BY m
"""
