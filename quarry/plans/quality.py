"""Data-quality checks: counts, key ranges, audits, constraints and foreign keys.

Each check returns its findings as a table (violations, one row per offending
row and rule), so that an empty result means the check passed and the
findings can be written next to the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import RetailStar, load_retail_star, read_table

LOADED_TABLES = (
    "store_customers",
    "store_products",
    "store_orders",
    "store_order_items",
    "store_staging_rows",
    "shop_customers",
    "shop_orders",
    "shop_payments",
    "movie_catalog",
    "bank_accounts_raw",
    "supply_transactions",
    "country_indicators",
)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its row count (every row) and its column count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and the column names and types, as one row."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        F.array(*[F.lit(f"{f.name} {f.dataType.simpleString()}") for f in df.schema.fields]).alias(
            "columns"
        ),
    )


def key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total rows against distinct keys; equal counts mean the key is unique."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct(F.struct(*keys)).alias("distinct_keys"),
    ).withColumn("unique", F.col("total_rows") == F.col("distinct_keys"))


def null_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: the total and, per column, the number of NULLs."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
    )


def key_range(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows, distinct non-null keys, smallest and largest key of one key column."""
    return df.agg(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(key).alias("distinct_keys"),
        F.min(key).cast("bigint").alias("min_key"),
        F.max(key).cast("bigint").alias("max_key"),
    )


def staging_quality_audit(staging: DataFrame) -> DataFrame:
    """One-row audit of the raw staging export (no row dropped or merged)."""
    nulls = [
        "row_id", "order_id", "customer_id", "product_id", "sales", "quantity", "profit",
    ]
    return staging.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("row_id").alias("unique_row_ids"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in nulls],
        F.min("row_id").alias("min_row_id"),
        F.max("row_id").alias("max_row_id"),
    )


# Declared limits of the warehouse star, in characters.
TEXT_LIMITS = {
    "customer_id": 20,
    "product_id": 20,
    "order_id": 20,
    "ship_mode": 20,
    "region": 20,
    "postal_code": 10,
    "segment": 50,
    "product_name": 255,
}
DEFAULT_TEXT_LIMIT = 100
# Largest absolute value each money column can hold (decimal(15,4) and (5,4)).
PRECISION_LIMITS = {"sales": 10**11, "profit": 10**11, "discount": 10}
NULLABLE = ("segment", "country")
CUSTOMER_ATTRIBUTES = ("customer_name", "segment", "country")
ORDER_ATTRIBUTES = (
    "customer_id", "order_date", "ship_date", "ship_mode", "city", "state", "postal_code", "region",
)


def _conflicts(
    rows: DataFrame, lines: DataFrame, key: str, attributes: Sequence[str], rule: str
) -> DataFrame:
    """Rows of every key whose rows disagree on any attribute (NULLs equal each other).

    Disagreement is found per key with a grouped distinct count (map-side
    combined), then joined to ``lines``, the row ids and keys, to tag every row
    of a conflicting key.
    """
    bad = (
        rows.groupBy(key)
        .agg(F.countDistinct(F.struct(*attributes)).alias("__versions"))
        .filter(F.col("__versions") > 1)
        .select(F.col(key).alias("__bad_key"))
    )
    return lines.join(bad, lines[key].eqNullSafe(bad["__bad_key"])).select(
        "row_id", F.lit(rule).alias("rule")
    )


def _repeated_ids(rows: DataFrame) -> DataFrame:
    """Every row id that several different rows have.

    Rows are told apart by two 64-bit hashes, so that only these are shuffled.
    """
    # A hash passes over nulls: which values are null counts too.
    values = [x for c in rows.columns for x in (F.col(c), F.col(c).isNull())]
    hashed = rows.select(
        "row_id", F.xxhash64(*values).alias("__one"), F.xxhash64(F.lit(1), *values).alias("__two")
    )
    differ = [F.min(h) < F.max(h) for h in ("__one", "__two")]
    return hashed.groupBy("row_id").agg((differ[0] | differ[1]).alias("__differ")).filter("__differ")


def check_constraints(rows: DataFrame) -> DataFrame:
    """Every (row_id, rule) that would break the star's declared constraints.

    Rules: ``not_null:C``, ``length:C``, ``precision:C``, ``duplicate:row_id``,
    ``conflict:customer`` and ``conflict:order``.  ``rows`` are loaded staging
    rows (dates parsed); identical copies count once.  No step depends on
    copies, so the optimizer drops a ``dropDuplicates`` of whole rows before it.
    """
    rules = []
    for f in rows.schema.fields:
        c = F.col(f.name)
        if f.name not in NULLABLE:
            rules.append(F.when(c.isNull(), F.lit(f"not_null:{f.name}")))
        if f.dataType.simpleString() == "string":
            limit = TEXT_LIMITS.get(f.name, DEFAULT_TEXT_LIMIT)
            rules.append(F.when(F.char_length(c) > limit, F.lit(f"length:{f.name}")))
        if f.name in PRECISION_LIMITS:
            rules.append(
                F.when(F.abs(c) >= PRECISION_LIMITS[f.name], F.lit(f"precision:{f.name}"))
            )
    broken = F.filter(F.array(*rules), lambda x: x.isNotNull())
    per_row = rows.select("row_id", broken.alias("rules")).filter(F.size("rules") > 0).distinct()
    lines = rows.select("row_id", "customer_id", "order_id").distinct()
    out = (
        per_row.select("row_id", F.explode("rules").alias("rule"))
        .unionByName(_repeated_ids(rows).select("row_id", F.lit("duplicate:row_id").alias("rule")))
        .unionByName(_conflicts(rows, lines, "customer_id", CUSTOMER_ATTRIBUTES, "conflict:customer"))
        .unionByName(_conflicts(rows, lines, "order_id", ORDER_ATTRIBUTES, "conflict:order"))
    )
    return out.distinct()


def check_foreign_keys(star: RetailStar) -> DataFrame:
    """Child rows whose non-null reference has no parent, for the three star keys."""
    orders = (
        star.orders.filter(F.col("customer_id").isNotNull())
        .join(star.customers.select("customer_id"), "customer_id", "left_anti")
        .select(
            F.lit("orders.customer_id").alias("relation"),
            F.col("order_id").alias("child_key"),
            F.col("customer_id").alias("missing_value"),
        )
    )
    item_orders = (
        star.items.filter(F.col("order_id").isNotNull())
        .join(star.orders.select("order_id"), "order_id", "left_anti")
        .select(
            F.lit("order_items.order_id").alias("relation"),
            F.col("row_id").cast("string").alias("child_key"),
            F.col("order_id").alias("missing_value"),
        )
    )
    item_products = (
        star.items.filter(F.col("product_key").isNotNull())
        .join(star.products.select("product_key"), "product_key", "left_anti")
        .select(
            F.lit("order_items.product_key").alias("relation"),
            F.col("row_id").cast("string").alias("child_key"),
            F.col("product_key").cast("string").alias("missing_value"),
        )
    )
    return orders.unionByName(item_orders).unionByName(item_products)


# ---------------------------------------------------------------- jobs


def row_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_counts({t: read_table(spark, base_dir, t) for t in LOADED_TABLES})


def key_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    products = read_table(spark, base_dir, "store_products")
    items = read_table(spark, base_dir, "store_order_items")
    return key_range(products, "store_products", "product_key").unionByName(
        key_range(items, "store_order_items", "row_id")
    )


def staging_quality_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging_quality_audit(read_table(spark, base_dir, "store_staging_rows"))


def check_constraints_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from quarry.plans.warehouse import load_staging_rows

    loaded = load_staging_rows(read_table(spark, base_dir, "store_staging_rows")).loaded
    return check_constraints(loaded.dropDuplicates())


def check_foreign_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_foreign_keys(load_retail_star(spark, base_dir))


KEY_RANGE_SQL = """
SELECT 'store_products' AS table_name, 'product_key' AS key_column,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT product_key) AS BIGINT) AS distinct_keys,
       CAST(MIN(product_key) AS BIGINT) AS min_key, CAST(MAX(product_key) AS BIGINT) AS max_key
FROM store_products
UNION ALL
SELECT 'store_order_items', 'row_id', COUNT(*), COUNT(DISTINCT row_id), MIN(row_id), MAX(row_id)
FROM store_order_items
"""

STAGING_QUALITY_AUDIT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(DISTINCT row_id) AS BIGINT) AS unique_row_ids,
       CAST(COUNT(*) - COUNT(row_id) AS BIGINT) AS null_row_id,
       CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS null_order_id,
       CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS null_customer_id,
       CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS null_product_id,
       CAST(COUNT(*) - COUNT(sales) AS BIGINT) AS null_sales,
       CAST(COUNT(*) - COUNT(quantity) AS BIGINT) AS null_quantity,
       CAST(COUNT(*) - COUNT(profit) AS BIGINT) AS null_profit,
       MIN(row_id) AS min_row_id, MAX(row_id) AS max_row_id
FROM store_staging_rows
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'orders.customer_id' AS relation, o.order_id AS child_key, o.customer_id AS missing_value
FROM store_orders o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'order_items.order_id', CAST(i.row_id AS VARCHAR), i.order_id
FROM store_order_items i WHERE i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'order_items.product_key', CAST(i.row_id AS VARCHAR), CAST(i.product_key AS VARCHAR)
FROM store_order_items i WHERE i.product_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_products p WHERE p.product_key = i.product_key)
"""
