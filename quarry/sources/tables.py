"""Named Parquet tables and the two data models built from them.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  The retail warehouse is a star of four tables and the
marketplace model has three; both are returned as small records of lazy
DataFrames so that each job reads only the columns and rows it needs
(Catalyst prunes columns and pushes filters into the Parquet scan).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Hidden columns that record where a row was stored: file, then position in it.
STORED_FILE = "__stored_file"
STORED_INDEX = "__stored_index"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add the row's stored position: file path, then row index within the file.

    Spark rows have no order of their own.  "First row" semantics (keep the
    first copy, take the first matching row) need the order the rows were
    written in, which Parquet exposes through the ``_metadata`` column of a
    file scan.  Must be applied directly to a file-scan DataFrame.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(STORED_FILE),
        F.col("_metadata.row_index").alias(STORED_INDEX),
    )


def stored_order_columns() -> list[Column]:
    return [F.col(STORED_FILE).asc(), F.col(STORED_INDEX).asc()]


@dataclass(frozen=True)
class RetailStar:
    """The retail warehouse: customers 1:N orders 1:N items N:1 products.

    ``order_level`` optionally holds per-order revenue and profit joined to the
    order attributes, and ``product_level`` per-product revenue and profit,
    precomputed once when several reports share them.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame
    order_level: DataFrame | None = None
    product_level: DataFrame | None = None


def load_retail_star(spark: SparkSession, base_dir: str) -> RetailStar:
    return RetailStar(
        customers=read_table(spark, base_dir, "store_customers"),
        products=read_table(spark, base_dir, "store_products"),
        orders=read_table(spark, base_dir, "store_orders"),
        items=read_table(spark, base_dir, "store_order_items"),
    )


@dataclass(frozen=True)
class Marketplace:
    """The marketplace model: customers 1:1 orders 1:N payments.

    ``customer_id`` joins customers to orders; ``customer_unique_id`` names the
    person behind several customer ids.
    """

    customers: DataFrame
    orders: DataFrame
    payments: DataFrame


def load_marketplace(spark: SparkSession, base_dir: str) -> Marketplace:
    return Marketplace(
        customers=read_table(spark, base_dir, "shop_customers"),
        orders=read_table(spark, base_dir, "shop_orders"),
        payments=read_table(spark, base_dir, "shop_payments"),
    )
