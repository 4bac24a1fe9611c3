"""Demand forecast: the units each region will need of each sub-category, to plan stock.

Monthly demand of one pair of region and sub-category is small and noisy.  Its
level is therefore taken from the pair's own past year, while the seasons come
from all regions' demand for the sub-category, and the growth from all demand.
How much this forecast counts against a plain repetition of last year is
decided by forecasting earlier months, whose demand is known.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import RetailStar, load_retail_star

PAIR = ["region", "sub_category"]
HORIZON = 3  # months forecast at a time
# Tried weights of the seasonal forecast, and factors on it.  Last year always counts
# for a quarter, which guards against a season or growth misread from few sales.
# Where most months sell little or nothing, the mean month is more than the usual one,
# so less than the mean comes closer.
BLENDS = [(share, factor) for share in (0.0, 0.25, 0.5, 0.75) for factor in (0.6, 0.7, 0.8, 0.9, 1.0)]


def month_number(date: str) -> Column:
    """Months since the year 0, so that months can be added and subtracted."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(number: str) -> Column:
    return F.make_date(F.expr(f"{number} DIV 12"), F.col(number) % 12 + 1, F.lit(1))


def monthly_demand(star: RetailStar) -> DataFrame:
    """Units sold per region, sub-category and month (numbered by ``month_number``)."""
    lines = star.items.join(star.products.select("product_key", "sub_category"), "product_key")
    # One row per order and sub-category before the orders are joined.
    ordered = lines.groupBy("order_id", "sub_category").agg(F.sum("quantity").alias("quantity"))
    return (
        ordered.join(star.orders.select("order_id", "region", month_number("order_date").alias("month")), "order_id")
        .groupBy(*PAIR, "month")
        .agg(F.sum("quantity").cast("double").alias("quantity"))
    )


def candidate_forecasts(demand: DataFrame, first_month: int) -> DataFrame:
    """Two forecasts of each pair for the months from ``first_month`` on, from the demand before it.

    ``repeated`` is the demand of twelve months earlier.  ``seasonal`` is the
    pair's demand of the past twelve months, dealt to the months as the whole
    sub-category sold in past years, times the year's growth.  Without a whole
    year of demand every month gets the same share.
    """
    past = demand.filter(F.col("month") < first_month).withColumn(
        "year", F.floor((first_month - 1 - F.col("month")) / 12)
    )
    growth = past.agg(
        F.try_divide(F.sum(F.when(F.col("year") == 0, F.col("quantity"))), F.sum(F.when(F.col("year") == 1, F.col("quantity"))))
        .alias("growth"),
        F.floor((first_month - F.min("month")) / 12).alias("years"),
    )
    seasons = (
        past.join(F.broadcast(growth))
        .filter("year < years")
        .groupBy("sub_category", (F.col("month") % 12).alias("season"))
        .agg(F.sum("quantity").alias("sold"))
    )
    whole = Window.partitionBy("sub_category")
    seasons = seasons.withColumn("share", F.try_divide("sold", F.sum("sold").over(whole))).drop("sold")
    level = past.groupBy(*PAIR).agg(
        F.sum(F.when(F.col("year") == 0, F.col("quantity")).otherwise(0.0)).alias("level")
    )
    last_year = past.select(*PAIR, (F.col("month") + 12).alias("month"), F.col("quantity").alias("repeated"))
    months = F.array(*[F.lit(first_month + i) for i in range(HORIZON)])
    share = F.coalesce("share", F.when(F.col("years") > 0, 0.0).otherwise(1 / 12))
    return (
        level.join(F.broadcast(growth))
        .select("*", F.explode(months).alias("month"))
        .withColumn("season", F.col("month") % 12)
        .join(seasons, ["sub_category", "season"], "left")
        .join(last_year, [*PAIR, "month"], "left")
        .select(
            *PAIR,
            "month",
            F.coalesce("repeated", F.lit(0.0)).alias("repeated"),
            (F.col("level") * share * F.coalesce("growth", F.lit(1.0))).alias("seasonal"),
        )
    )


def demand_forecast(star: RetailStar, first_month: dt.date | None = None) -> DataFrame:
    """Units of each region and sub-category in the three months from ``first_month`` on.

    Only demand before ``first_month`` is used; it defaults to two months
    before the latest month with sales, so that the forecast can be compared
    with what was sold.  Pairs without earlier sales are left out.
    """
    demand = materialize(monthly_demand(star))
    if first_month is None:
        latest = demand.agg(F.max("month")).first()[0]
        start = (latest or 0) - HORIZON + 1
    else:
        start = first_month.year * 12 + first_month.month - 1
    known = demand.filter(F.col("month") < start)
    # Forecasts made for the year before, in which every season occurs once.
    trials = [candidate_forecasts(known, start - back).filter(F.col("month") < start) for back in range(3, 13, HORIZON)]
    tried = reduce(DataFrame.unionByName, trials).join(known, [*PAIR, "month"], "left")
    errors = tried.agg(
        *(F.sum(F.abs(_blend(*b) - F.coalesce("quantity", F.lit(0.0)))).alias(str(i)) for i, b in enumerate(BLENDS))
    ).first()
    best = min(range(len(BLENDS)), key=lambda i: errors[i] or 0.0)
    return candidate_forecasts(known, start).select(
        *PAIR, month_start("month").alias("month_start"), _blend(*BLENDS[best]).alias("forecast_quantity")
    )


def _blend(share: float, factor: float) -> Column:
    return share * factor * F.col("seasonal") + (1 - share) * F.col("repeated")


def demand_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand forecast of the warehouse's last three months, from the sales before them."""
    return demand_forecast(load_retail_star(spark, base_dir))
