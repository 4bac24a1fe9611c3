"""How likely each retail customer is to order in the coming 90 days, to aim vouchers and reminders.

A logistic regression learns from the four quarters before the forecast: what
was known of each customer when a quarter began, and whether they ordered in
it.  The quarter that began a year earlier has its own level, since the
forecast falls in the same season.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

DAYS = 90  # length of a forecast
QUARTERS = 4  # earlier periods of that length to learn from
FEATURES = ["recency", "tenure", "frequency", "rate", "last_quarter", "last_year", "same_season"]


def _known_at(first_day: dt.date, back: int) -> Column:
    """A customer's orders before the period that starts ``back`` periods earlier, and whether they ordered in it."""
    start = F.lit(first_day - dt.timedelta(DAYS * back))
    age = F.datediff(start, F.col("order_date"))

    def orders_within(days: int) -> Column:
        return F.count_if((age > 0) & (age <= days))

    return F.struct(
        F.lit(back).alias("back"),
        F.min(F.when(age > 0, age)).alias("newest"),
        F.max(F.when(age > 0, age)).alias("oldest"),
        F.count_if(age > 0).alias("orders"),
        orders_within(DAYS).alias("orders_quarter"),
        orders_within(365).alias("orders_year"),
        F.count_if((age <= 0) & (age > -DAYS)).alias("orders_after"),
    )


def customer_history(orders: DataFrame, first_day: dt.date) -> DataFrame:
    """Features of each customer at the start of the forecast (back 0) and of every earlier period.

    One aggregate over the orders before ``first_day`` serves all periods.
    """
    known = orders.filter((F.col("order_date") < F.lit(first_day)) & F.col("customer_id").isNotNull())
    periods = F.array(*[_known_at(first_day, back) for back in range(QUARTERS + 1)])
    return (
        known.groupBy("customer_id")
        .agg(periods.alias("periods"))
        .select("customer_id", F.explode("periods").alias("p"))
        .select("customer_id", "p.*")
        .filter("orders > 0")
        .select(
            "customer_id",
            "back",
            F.log1p("newest").alias("recency"),
            F.log1p("oldest").alias("tenure"),
            F.log1p("orders").alias("frequency"),
            F.log(F.col("orders") / (F.col("oldest") + DAYS)).alias("rate"),
            F.log1p("orders_quarter").alias("last_quarter"),
            F.log1p("orders_year").alias("last_year"),
            F.col("back").isin(0, QUARTERS).cast("double").alias("same_season"),
            (F.col("orders_after") > 0).cast("double").alias("ordered"),
        )
    )


def customer_reorder_forecast(orders: DataFrame, first_day: dt.date | None = None) -> DataFrame:
    """Probability that each customer orders in the 90 days from ``first_day`` on.

    Only orders before ``first_day`` are used; it defaults to 89 days before
    the latest order, so that the forecast can be compared with what happened.
    Customers without an earlier order are left out.  If no customer is known
    for longer than 90 days there is nothing to learn from, and all get 0.5.
    """
    if first_day is None:
        latest = orders.agg(F.max("order_date")).first()[0]
        first_day = (latest or dt.date(2000, 1, 1)) - dt.timedelta(DAYS - 1)
    history = materialize(customer_history(orders, first_day))
    past, now = history.filter("back > 0"), history.filter("back = 0")
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("reorder_probability"))
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="ordered", probabilityCol="chance").fit(features.transform(past))
    return model.transform(features.transform(now)).select(
        "customer_id", vector_to_array("chance")[1].alias("reorder_probability")
    )


def customer_reorder_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chances that customers order in the last 90 days of the warehouse, from the orders before them."""
    return customer_reorder_forecast(read_table(spark, base_dir, "store_orders"))
