"""Running totals over a whole table in a given order, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def with_running_totals(df: DataFrame, order: Sequence[str], amount: str) -> DataFrame:
    """Add __before (sum of ``amount`` in earlier rows) and __row (number of earlier rows).

    Rows are cut into ranges of the order, one per partition; each range adds
    the totals of the ranges before it.  Ties keep the rows' order of arrival,
    which also splits a value that many rows share.  The cut is written once,
    so every later step and retry sees the same ranges.
    """
    keys = [*order, "__arrival"]
    ranges = materialize(
        df.withColumn("__arrival", F.monotonically_increasing_id())
        .repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
        .withColumn("__range", F.spark_partition_id())
    )
    totals = ranges.groupBy("__range").agg(F.sum(amount).alias("amount"), F.count("*").alias("rows"))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small whatever the size of the table.
    offsets = totals.select(
        "__range",
        F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("__amount"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("__rows"),
    )
    within = Window.partitionBy("__range").orderBy(*keys)
    return (
        ranges.withColumns(
            {
                "__before": F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(amount),
                "__row": F.row_number().over(within) - 1,
            }
        )
        .join(F.broadcast(offsets), "__range")
        .withColumns({"__before": F.col("__before") + F.col("__amount"), "__row": F.col("__row") + F.col("__rows")})
        .drop("__range", "__amount", "__rows", "__arrival")
    )
