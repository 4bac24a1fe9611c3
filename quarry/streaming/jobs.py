"""Run the streaming jobs to completion over a table folder (for scheduled runs).

Each run gets its own output and checkpoint folder under the session's shared
checkpoint folder; an ``availableNow`` trigger processes everything present
and stops.  A long-running deployment calls the ``run_*`` functions directly
with fixed folders and no ``availableNow`` trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_folder
from quarry.sources.tables import table_path
from quarry.streaming.payments import read_payment_type_totals, run_payment_type_totals
from quarry.streaming.sources import parquet_stream
from quarry.streaming.staging import (
    read_daily_revenue,
    read_ingested,
    run_daily_revenue,
    run_staging_ingest,
)


def streaming_payment_type_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments, exact total value and distinct orders per payment type, re-sent copies dropped."""
    folder = new_folder(spark, "payment-type-totals")
    stream = parquet_stream(spark, table_path(base_dir, "shop_payments"))
    for handle in run_payment_type_totals(stream, f"{folder}/out", f"{folder}/checkpoint"):
        handle.awaitTermination()
    return read_payment_type_totals(spark, f"{folder}/out")


def staging_stream_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staging table after streaming in the export: one row per row id with valid dates."""
    folder = new_folder(spark, "staging-ingest")
    stream = parquet_stream(spark, table_path(base_dir, "store_staging_rows"))
    run_staging_ingest(
        stream, f"{folder}/table", f"{folder}/quarantine", f"{folder}/checkpoint"
    ).awaitTermination()
    return read_ingested(spark, f"{folder}/table")


def daily_revenue_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and line count per order date, late rows (over 30 days behind) left out."""
    folder = new_folder(spark, "daily-revenue")
    stream = parquet_stream(spark, table_path(base_dir, "store_staging_rows"))
    run_daily_revenue(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return read_daily_revenue(spark, f"{folder}/out")
