"""Find the rows in which two large tables differ, without joining them.

Both tables are cut into ranges of a key.  Each range is reduced to a row count
and a sum of row hashes, so equal ranges are recognised from a few numbers.
Ranges that differ are cut again, and only rows of the small ranges that still
differ are compared value by value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

from quarry.plans.warehouse import load_staging_rows, merge_staging_into_star, publish_star, read_published_star
from quarry.session import materialize, new_folder
from quarry.sources.tables import load_retail_star, read_table

SIDE = "__side"
RANGE = "__range"

# A table is cut into at most 2**RANGE_BITS ranges, and each of these into as many again.
RANGE_BITS = 10
# Most conditions on the key that a scan is given to skip files and row groups.
MOST_SPANS = 32


def _range_number(key: str, bits: int) -> Column:
    return F.shiftright(F.col(key).cast("bigint"), bits)


def _unequal_ranges(rows: DataFrame, key: str, bits: int) -> DataFrame:
    """Numbers of the ranges of ``2**bits`` keys whose rows differ between the sides."""
    columns = [F.col(f"`{c}`") for c in rows.columns if c != SIDE]
    # Hashes skip NULLs, so their places are hashed as well.
    row_hash = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(20,0)")
    return (
        rows.groupBy(_range_number(key, bits).alias(RANGE))
        .agg(F.sum(SIDE).alias("__rows"), F.sum(row_hash * F.col(SIDE)).alias("__hashes"))
        .filter("__rows <> 0 OR __hashes <> 0")
        .select(RANGE)
    )


def key_spans(numbers: list[int], bits: int, most: int = MOST_SPANS) -> list[tuple[int, int]]:
    """First and last key of spans that cover the numbered ranges, joined across the narrowest gaps."""
    numbers = sorted(numbers)
    gaps = sorted(range(1, len(numbers)), key=lambda i: numbers[i - 1] - numbers[i])
    cuts = sorted(i for i in gaps[: most - 1] if numbers[i] - numbers[i - 1] > 1)
    return [
        (numbers[start] << bits, ((numbers[end - 1] + 1) << bits) - 1)
        for start, end in zip([0, *cuts], [*cuts, len(numbers)])
        if numbers
    ]


def differing_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that do not occur equally often in both tables.

    Both need the same columns and types; ``key`` is a whole number, which may
    repeat or be NULL.  The result has these columns, ``rows_before`` and
    ``rows_after``: a changed row appears once with its old and once with its
    new values.  Tables stored in order of the key are read a second time only
    where they differ.
    """
    if [(f.name, f.dataType) for f in before.schema] != [(f.name, f.dataType) for f in after.schema]:
        raise ValueError("the tables have different columns or types")
    if not isinstance(before.schema[key].dataType, (ByteType, ShortType, IntegerType, LongType)):
        raise ValueError(f"{key} is not a whole number")

    rows = before.withColumn(SIDE, F.lit(1)).unionAll(after.withColumn(SIDE, F.lit(-1)))
    low, high = rows.agg(F.min(key), F.max(key)).first()
    bits = 0
    while low is not None and (high >> bits) - (low >> bits) >= 2**RANGE_BITS:
        bits += 1

    coarse = [r[0] for r in _unequal_ranges(rows, key, bits).collect()]  # at most 2**RANGE_BITS + 1
    spans = key_spans([n for n in coarse if n is not None], bits)
    # Spans of the outermost ranges may pass the ends of the key's type.
    conditions = [F.col(key).between(max(first, low), min(last, high)) for first, last in spans]
    if None in coarse:
        conditions.append(F.col(key).isNull())
    suspects = rows.filter(reduce(Column.__or__, conditions, F.lit(False)))

    fine_bits = max(0, bits - RANGE_BITS)
    # Written first, so that its known size decides how it is joined.
    fine = materialize(_unequal_ranges(suspects, key, fine_bits))
    unequal = suspects.join(fine, _range_number(key, fine_bits).eqNullSafe(fine[RANGE]), "left_semi")
    return (
        unequal.groupBy(*[f"`{c}`" for c in before.columns])
        .agg(F.count_if(F.col(SIDE) == 1).alias("rows_before"), F.count_if(F.col(SIDE) == -1).alias("rows_after"))
        .filter("rows_before <> rows_after")
    )


# ---------------------------------------------------------------- jobs

LINE_COLUMNS = ("row_id", "order_id", "sales", "quantity", "discount", "profit")


def load_line_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the staging export into the warehouse and list every order line that this added or changed."""
    folder = new_folder(spark, "line-audit")
    star = load_retail_star(spark, base_dir)
    loaded = load_staging_rows(read_table(spark, base_dir, "store_staging_rows")).loaded
    publish_star(merge_staging_into_star(star, loaded), folder)
    merged = read_published_star(spark, folder)
    return differing_rows(star.items.select(*LINE_COLUMNS), merged.items.select(*LINE_COLUMNS), "row_id")


LOAD_LINE_AUDIT_SQL = """
WITH staged AS (
  SELECT DISTINCT row_id, order_id, CAST(sales AS DECIMAL(15,4)) AS sales, quantity,
         CAST(discount AS DECIMAL(5,4)) AS discount, CAST(profit AS DECIMAL(15,4)) AS profit
  FROM store_staging_rows
  WHERE try_strptime(order_date, '%m/%d/%Y') IS NOT NULL AND try_strptime(ship_date, '%m/%d/%Y') IS NOT NULL
), known AS (
  SELECT row_id, order_id, sales, quantity, discount, profit FROM store_order_items
), lines AS (
  SELECT *, 1 AS old, 0 AS new FROM known
  UNION ALL
  SELECT *, 0, 1 FROM known WHERE row_id NOT IN (SELECT row_id FROM staged WHERE row_id IS NOT NULL)
  UNION ALL
  SELECT *, 0, 1 FROM staged
)
SELECT row_id, order_id, sales, quantity, discount, profit, SUM(old) AS rows_before, SUM(new) AS rows_after
FROM lines GROUP BY ALL HAVING SUM(old) <> SUM(new)
"""
