"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.running import with_running_totals
from quarry.session import materialize
from quarry.sources.tables import read_table


def balanced_shards(rows: DataFrame, shards: int, key: str = "doc_id", size: str = "size") -> DataFrame:
    """Cut ``rows`` in the order of ``key`` into ``shards`` runs of nearly equal ``size``.

    Adds shard (from 0) and slot (the row's place in its shard, gapless from
    0).  A row belongs to the shard in which its middle byte falls, so a shard
    misses the equal share by half a row at either end at most.  Sizes are
    positive integers.  Null keys come first; equal keys stay next to each
    other in no set order.  Columns named shard or slot are replaced.
    """
    placed = with_running_totals(rows.drop("shard", "slot"), [key], size)
    total = F.broadcast(rows.agg(F.sum(size).alias("__total")))
    middle = 2 * F.col("__before") + F.col(size)
    placed = materialize(
        placed.join(total)
        .withColumn("__middle", middle * shards)
        .withColumn("shard", F.expr("CAST(__middle DIV (2 * __total) AS INT)"))
        .drop("__middle", "__total", "__before")
    )
    first = placed.groupBy("shard").agg(F.min("__row").alias("__first"))
    return (
        placed.join(F.broadcast(first), "shard")
        .withColumn("slot", F.col("__row") - F.col("__first"))
        .drop("__row", "__first")
    )


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size: text bytes and eight for each row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return balanced_shards(sized, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
