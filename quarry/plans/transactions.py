"""Supply-chain transaction checks and the country indicator series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import STORED_FILE, STORED_INDEX, read_table, with_stored_order

INDICATOR_METRICS = ("lifeExp", "gdpPercap", "pop")


def gross_revenue() -> F.Column:
    return F.col("Quantity") * F.col("Unit_Price")


def transaction_totals(df: DataFrame) -> DataFrame:
    """Total gross revenue (quantity times unit price), total cost (gross plus
    shipping) and mean gross revenue per row.  Sums over no values are 0."""
    gross = gross_revenue()
    cost = gross + F.col("Shipping_Cost")
    return df.agg(
        F.coalesce(F.sum(gross), F.lit(0.0)).alias("total_gross_revenue"),
        F.coalesce(F.sum(cost), F.lit(0.0)).alias("total_cost"),
        F.avg(gross).alias("avg_gross_revenue"),
    )


def lookup_transactions(df: DataFrame, ids: Sequence[str] | DataFrame) -> DataFrame:
    """Region and gross revenue of the first stored row of each requested id.

    ``df`` must carry the stored-order columns (``with_stored_order``).  The
    ids may be a list or a one-column DataFrame of ``transaction_id``; each
    distinct id gives one row, with ``found`` false and NULLs when absent.
    The first row per id is a ``min_by`` aggregate (map-side combined), so an
    id repeated many times costs one partial result per task.
    """
    spark = df.sparkSession
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias("transaction_id")).distinct()
    else:
        # A list becomes a filter of the scan, which skips files and row groups.
        df = df.filter(F.col("Transaction_ID").isin(list(ids)))
        wanted = spark.createDataFrame([(i,) for i in dict.fromkeys(ids)], "transaction_id string")
    first = (
        df.join(wanted, df["Transaction_ID"] == wanted["transaction_id"], "left_semi")
        .groupBy(F.col("Transaction_ID").alias("__tid"))
        .agg(
            F.min_by(
                F.struct(F.col("Region").alias("region"), gross_revenue().alias("gross_revenue")),
                F.struct(STORED_FILE, STORED_INDEX),
            ).alias("__first")
        )
    )
    joined = wanted.join(first, wanted["transaction_id"] == first["__tid"], "left")
    return joined.select(
        "transaction_id",
        F.col("__tid").isNotNull().alias("found"),
        F.col("__first.region").alias("region"),
        F.col("__first.gross_revenue").alias("gross_revenue"),
    )


def metric_series(df: DataFrame, continent: str = "Asia", metric: str = "lifeExp") -> DataFrame:
    """One indicator per country and year of one continent, ascending by country and year."""
    if metric not in INDICATOR_METRICS:
        raise ValueError(f"metric must be one of {INDICATOR_METRICS}: {metric}")
    return (
        df.filter(F.col("continent") == F.lit(continent))
        .select("country", "year", F.col(metric).cast("double").alias("value"))
        .orderBy("country", "year")
    )


def transaction_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return transaction_totals(read_table(spark, base_dir, "supply_transactions"))


def lookup_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    table = with_stored_order(read_table(spark, base_dir, "supply_transactions"))
    return lookup_transactions(table, ["TXN-100003"])


def metric_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metric_series(read_table(spark, base_dir, "country_indicators"))


TRANSACTION_TOTALS_SQL = """
SELECT COALESCE(SUM(Quantity * Unit_Price), 0) AS total_gross_revenue,
       COALESCE(SUM(Quantity * Unit_Price + Shipping_Cost), 0) AS total_cost,
       AVG(Quantity * Unit_Price) AS avg_gross_revenue
FROM supply_transactions
"""

METRIC_SERIES_SQL = """
SELECT country, year, CAST(lifeExp AS DOUBLE) AS value
FROM country_indicators WHERE continent = 'Asia' ORDER BY country, year
"""
