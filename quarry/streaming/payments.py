"""Running payment totals per payment type, with re-sent copies dropped."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.versions import latest_version, read_version, write_version

NOT_SPECIFIED = "Not Specified"


def _type() -> F.Column:
    return F.coalesce(F.col("payment_type"), F.lit(NOT_SPECIFIED)).alias("payment_type")


def payment_totals_streams(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two streaming aggregates over a payment stream.

    * counts and exact sums per type over distinct rows (a row identical to
      one already received is dropped, using keyed state);
    * distinct orders per type (state keyed by type and order id).

    Streaming cannot run two aggregations in one query, so the distinct
    orders are a second query; the two small results are joined when read.
    """
    totals = (
        payments.dropDuplicates()
        .select(_type(), "payment_value")
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("payment_value").cast("decimal(22,2)").alias("total_value"),
        )
    )
    orders = (
        payments.select(_type(), "order_id")
        .dropDuplicates(["payment_type", "order_id"])
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return totals, orders


def run_payment_type_totals(
    payments: DataFrame, output_dir: str, checkpoint_root: str, available_now: bool = True
):
    """Start (or resume) both queries; each micro-batch publishes its complete result
    as a new version under ``output_dir``.  Returns the two query handles."""
    totals, orders = payment_totals_streams(payments)
    handles = []
    for name, frame in (("totals", totals), ("orders", orders)):
        folder = posixpath.join(output_dir, name)

        def publish(batch: DataFrame, batch_id: int, folder: str = folder) -> None:
            write_version(batch, folder, batch_id)

        writer = (
            frame.writeStream.outputMode("complete")
            .option("checkpointLocation", posixpath.join(checkpoint_root, name))
            .foreachBatch(publish)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        handles.append(writer.start())
    return handles


def read_payment_type_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest published totals joined with the newest distinct-order counts."""
    parts = []
    for name in ("totals", "orders"):
        folder = posixpath.join(output_dir, name)
        version = latest_version(spark, folder)
        if version is None:
            raise ValueError(f"nothing published yet under {folder}")
        parts.append(read_version(spark, folder, version))
    return parts[0].join(parts[1], "payment_type").select(
        "payment_type", "payments", "total_value", F.col("orders").cast("bigint")
    )
