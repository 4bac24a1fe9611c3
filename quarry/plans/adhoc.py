"""Ad-hoc access: previews, caller SQL with named parameters, row changes.

Parquet tables cannot be updated in place, so row changes produce a new
version of the table (inserts are a union, updates a ``CASE``, deletes a
filter) together with the number of rows each change touched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows Spark finds, in no particular order (a quick look)."""
    return df.limit(n)


def register_tables(spark: SparkSession, base_dir: str, names: Sequence[str]) -> None:
    """Expose tables of a data folder to SQL under their own names."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, sql: str, params: Mapping[str, object] | None = None) -> DataFrame:
    """Run caller SQL (Spark SQL dialect) with named ``:param`` markers bound to values.

    Every statement returns a DataFrame, including ``SHOW`` and ``DESCRIBE``.
    Values are bound as literals by the analyzer, never pasted into the text.
    """
    return spark.sql(sql, args=dict(params or {}))


@dataclass(frozen=True)
class Insert:
    rows: DataFrame


@dataclass(frozen=True)
class Update:
    where: Column
    set: Mapping[str, Column] = field(default_factory=dict)


@dataclass(frozen=True)
class Delete:
    where: Column


@dataclass
class ChangeResult:
    table: DataFrame
    affected: list[tuple[str, int]]

    def report(self, spark: SparkSession) -> DataFrame:
        return change_report(spark, self.affected)


def change_report(spark: SparkSession, affected: Sequence[tuple[str, int]]) -> DataFrame:
    """One row for each change, in order: its kind and the number of rows it touched."""
    return spark.createDataFrame(
        [(i + 1, kind, n) for i, (kind, n) in enumerate(affected)],
        "step int, change string, rows_affected bigint",
    )


def apply_changes(table: DataFrame, changes: Sequence[Insert | Update | Delete]) -> ChangeResult:
    """Apply inserts, updates and deletes in order; count the rows each touched.

    A predicate that is NULL for a row leaves that row alone, as in SQL.
    Counting runs one aggregate per change over the table as it stands then.
    """
    current = table
    affected: list[tuple[str, int]] = []
    for change in changes:
        if isinstance(change, Insert):
            rows = change.rows.select(*current.columns)
            affected.append(("insert", rows.count()))
            current = current.unionByName(rows)
        elif isinstance(change, Update):
            hit = F.coalesce(change.where, F.lit(False))
            affected.append(("update", current.agg(F.count_if(hit)).first()[0]))
            current = current.withColumns(
                {c: F.when(hit, v).otherwise(F.col(c)).cast(current.schema[c].dataType) for c, v in change.set.items()}
            )
        elif isinstance(change, Delete):
            hit = F.coalesce(change.where, F.lit(False))
            affected.append(("delete", current.agg(F.count_if(hit)).first()[0]))
            current = current.filter(~hit)
        else:
            raise TypeError(f"unknown change: {change!r}")
    return ChangeResult(current, affected)


# ---------------------------------------------------------------- jobs

# A sample of the kind of SQL callers run: orders per month in both shops.
MONTHLY_ORDERS_SQL = """
SELECT 'store' AS shop, date_format(order_date, 'yyyy-MM') AS month, COUNT(*) AS orders
FROM store_orders WHERE order_date >= :since GROUP BY 1, 2
UNION ALL
SELECT 'marketplace', substring(order_purchase_timestamp, 1, 7), COUNT(*)
FROM shop_orders WHERE order_purchase_timestamp >= CAST(:since AS STRING) GROUP BY 1, 2
"""


def preview_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 100 rows of the staging export, unordered."""
    return preview(read_table(spark, base_dir, "store_staging_rows"), 100)


def run_sql_query_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per month in both shops since a date passed as a named parameter."""
    import datetime as dt

    register_tables(spark, base_dir, ["store_orders", "shop_orders"])
    return run_sql(spark, MONTHLY_ORDERS_SQL, {"since": dt.date(2021, 1, 1)})
