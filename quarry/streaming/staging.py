"""Streaming ingestion of the staging export and streaming daily revenue.

Both jobs read the export as a stream in arrival order (``row_id`` order) and
drop repeated rows with keyed state on ``row_id``, so a copy is dropped however
many batches later it arrives.  Each micro-batch writes its output as its own
numbered partition or version; a batch replayed after a stop overwrites what
it wrote before, so a restarted job neither loses nor repeats rows.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_us_date
from quarry.functions.money import double_to_decimal
from quarry.operators.ordered import asc, with_prefix_sums
from quarry.plans.warehouse import load_staging_rows
from quarry.sources.versions import latest_version, read_version, write_version

LATE_DAYS = 30


# ---------------------------------------------------------------- ingestion


def _start(frame: DataFrame, checkpoint: str, handler, available_now: bool):
    writer = frame.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_staging_ingest(
    staging: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Append distinct staging rows to the staging table; bad dates to the quarantine.

    ``staging`` is a streaming DataFrame of raw export rows.  Every batch
    writes ``<table_dir>/batch=<id>`` and ``<quarantine_dir>/batch=<id>``.
    """
    # A row whose dates parse is no copy of one with the same id whose dates don't.
    dated = parse_us_date(F.col("order_date")).isNotNull() & parse_us_date(F.col("ship_date")).isNotNull()
    distinct = staging.withColumn("__dated", dated).dropDuplicates(["row_id", "__dated"]).drop("__dated")

    def handle(batch: DataFrame, batch_id: int) -> None:
        result = load_staging_rows(batch)
        result.loaded.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")
        result.quarantine.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")

    return _start(distinct, checkpoint, handle, available_now)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The staging table as ingested so far (all batches)."""
    return spark.read.parquet(table_dir).drop("batch")


# ---------------------------------------------------------------- daily revenue

DAILY_SCHEMA = "order_date date, revenue decimal(25,4), lines bigint"
STATE_SCHEMA = "latest_order_date date, late_rows bigint"


def keep_on_time(rows: DataFrame, carried_latest, late_days: int = LATE_DAYS, **range_options) -> DataFrame:
    """Flag rows whose order date is more than ``late_days`` before the latest
    order date of all rows with a smaller ``row_id``.

    The latest date before each row is a prefix maximum in ``row_id`` order,
    computed without a single-partition window, combined with the latest date
    carried over from earlier batches.
    """
    before = with_prefix_sums(
        rows, [asc("row_id")], {"__latest_before": F.col("order_date")}, how="max", **range_options
    )
    latest = F.greatest(F.col("__latest_before"), F.lit(carried_latest).cast("date"))
    late = latest.isNotNull() & (F.col("order_date") < F.date_sub(latest, late_days))
    return before.withColumn("late", late).drop("__latest_before")


def run_daily_revenue(
    staging: DataFrame,
    output_dir: str,
    checkpoint: str,
    available_now: bool = True,
    late_days: int = LATE_DAYS,
    **range_options,
):
    """Keep daily revenue and line counts across batches, leaving out late rows.

    Lateness is judged row by row against every earlier row (a prefix maximum
    in ``row_id`` order), not with an event-time watermark: a watermark only
    advances between micro-batches, so which rows it drops would depend on how
    the stream happens to be cut.

    Rows with bad dates are skipped; a repeated ``row_id`` counts once, at its
    first arrival.  Per batch: the new rows are written, each is judged against
    the latest order date seen before it, and the kept rows' totals are added
    to the previous version of the daily table.  The daily table, the carried
    latest date and the late-row count are written as version ``batch_id``.
    """
    valid = staging.withColumn("order_date", parse_us_date(F.col("order_date"))).withColumn(
        "ship_date", parse_us_date(F.col("ship_date"))
    )
    valid = valid.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    distinct = valid.dropDuplicates(["row_id"])
    rows_dir = posixpath.join(output_dir, "rows")
    daily_dir = posixpath.join(output_dir, "daily")
    state_dir = posixpath.join(output_dir, "state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        written = write_version(batch.select("row_id", "order_date", "sales"), rows_dir, batch_id)
        rows = spark.read.parquet(written)
        previous = latest_version(spark, state_dir, before=batch_id)
        if previous is None:
            carried, late_total = None, 0
            daily = spark.createDataFrame([], DAILY_SCHEMA)
        else:
            state = read_version(spark, state_dir, previous).first()
            carried, late_total = state["latest_order_date"], state["late_rows"]
            daily = read_version(spark, daily_dir, previous)
        judged = keep_on_time(rows, carried, late_days, **range_options)
        summary = judged.agg(
            F.max("order_date").alias("latest"), F.count_if(F.col("late")).alias("late")
        ).first()
        added = (
            judged.filter(~F.col("late"))
            .groupBy("order_date")
            .agg(
                F.sum(double_to_decimal(F.col("sales"), 15, 4)).alias("revenue"),
                F.count(F.lit(1)).alias("lines"),
            )
        )
        merged = (
            daily.unionByName(added.select("order_date", "revenue", "lines"), allowMissingColumns=False)
            .groupBy("order_date")
            .agg(
                F.sum("revenue").cast("decimal(25,4)").alias("revenue"),
                F.sum("lines").cast("bigint").alias("lines"),
            )
        )
        write_version(merged, daily_dir, batch_id)
        latest = max([d for d in (carried, summary["latest"]) if d is not None], default=None)
        state = spark.createDataFrame(
            [(latest, int(late_total) + int(summary["late"] or 0))], STATE_SCHEMA
        )
        write_version(state, state_dir, batch_id)

    return _start(distinct, checkpoint, handle, available_now)


def read_daily_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    folder = posixpath.join(output_dir, "daily")
    version = latest_version(spark, folder)
    if version is None:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return read_version(spark, folder, version)


def read_late_rows(spark: SparkSession, output_dir: str) -> int:
    folder = posixpath.join(output_dir, "state")
    version = latest_version(spark, folder)
    return 0 if version is None else int(read_version(spark, folder, version).first()["late_rows"])
