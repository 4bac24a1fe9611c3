"""Active customers of any period, from small stored summaries of each day.

A day's summary is a sketch of the customers who ordered.  Sketches can be
merged, and a customer who ordered on several days still counts once, so any
period is answered without reading the orders again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import new_folder
from quarry.sources.tables import read_table

# Sketches of 2**14 registers estimate with a standard error of about 0.8 per cent.
PRECISION = 14


def daily_customers(orders: DataFrame) -> DataFrame:
    """A sketch of the customers of every day with orders: day, customers."""
    return orders.groupBy(F.col("order_date").alias("day")).agg(
        F.hll_sketch_agg("customer_id", PRECISION).alias("customers")
    )


def active_between(summaries: DataFrame, first: dt.date, last: dt.date) -> int:
    """Estimated number of customers who ordered from ``first`` to ``last``, both included."""
    merged = summaries.filter(F.col("day").between(first, last)).agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0))).first()[0]


def _either(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def active_trend(summaries: DataFrame, lengths: tuple[int, ...] = (30, 365)) -> DataFrame:
    """Per calendar day, the estimated customers of the past ``lengths`` days, the day included.

    Spans of two, four, eight and more days are merged from two shorter ones.
    Any length is then two spans that may overlap, as merging counts nobody
    twice.  There is one row for each day, so one task orders them all.
    """
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # An empty table has no first day, and no days.
    days = span.filter("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    by_day = Window.orderBy("day")
    spans, length = days.join(summaries, "day", "left").withColumnRenamed("customers", "past_1"), 1
    while 2 * length <= max(lengths):
        here = F.col(f"past_{length}")
        spans = spans.withColumn(f"past_{2 * length}", _either(here, F.lag(here, length).over(by_day)))
        length *= 2
    found = []
    for wanted in lengths:
        part = 1 << (wanted.bit_length() - 1)
        here = F.col(f"past_{part}")
        whole = _either(here, F.lag(here, wanted - part).over(by_day))
        found.append(F.coalesce(F.hll_sketch_estimate(whole), F.lit(0)).alias(f"active_{wanted}_days"))
    return spans.select("day", *found)


def active_customers_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a summary of each day's customers, and the active customers of every day from them."""
    path = new_folder(spark, "daily-customers")
    daily_customers(read_table(spark, base_dir, "store_orders")).write.parquet(path)
    return active_trend(spark.read.parquet(path))
