"""Loading the warehouse: staging export, star schema, merges, reconciliation.

The flow is read, conform, split, check, write, reconcile:

* ``load_staging_rows`` parses the export's month/day/year dates strictly and
  splits the rows into loaded and quarantined (naming the failed column).
* ``normalize_sales_star`` splits loaded rows into customers, products, orders
  and order items; product keys are numbered 1..P in a fixed order of the
  product attributes, so any re-run gives every product the same key.
* ``merge_staging_into_star`` upserts loaded rows into an existing star:
  known products keep their key, new ones continue after the maximum, and a
  staging line replaces the warehouse line with the same ``row_id``.
* ``reconcile_totals`` compares measure totals over the lines both sides hold.

Executors move all rows; the Spark driver only sees counts.  Results are written to
new folders and published by the caller, never overwritten in place, so a
re-run after a failure starts from unchanged inputs.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_release_date, parse_us_date
from quarry.functions.money import double_to_decimal
from quarry.functions.names import simple_name
from quarry.functions.text import parse_money
from quarry.operators.ordered import asc, global_row_number
from quarry.session import materialize, new_folder
from quarry.sources.catalog import WriteOutcome, append_rows, read_target, write_many
from quarry.sources.files import DEFAULT_NA_TOKENS, blank_tokens
from quarry.sources.tables import RetailStar, load_retail_star, read_table, table_path
from quarry.sources.versions import latest_version, read_version, subfolders, version_path, write_version

logger = logging.getLogger(__name__)

# Header of the raw staging export and the column each header becomes.
STAGING_HEADERS = {
    "Row ID": "row_id",
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Segment": "segment",
    "Country": "country",
    "City": "city",
    "State": "state",
    "Postal Code": "postal_code",
    "Region": "region",
    "Product ID": "product_id",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Product Name": "product_name",
    "Sales": "sales",
    "Quantity": "quantity",
    "Discount": "discount",
    "Profit": "profit",
}

# Declared schema of the staging export after renaming (dates stay text until parsed).
STAGING_SCHEMA = (
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
    "customer_id string, customer_name string, segment string, country string, city string, "
    "state string, postal_code string, region string, product_id string, category string, "
    "sub_category string, product_name string, sales double, quantity bigint, discount double, "
    "profit double"
)

PRODUCT_ATTRIBUTES = ("product_id", "product_name", "category", "sub_category")
CUSTOMER_ATTRIBUTES = ("customer_name", "segment", "country")
ORDER_ATTRIBUTES = (
    "customer_id", "order_date", "ship_date", "ship_mode", "city", "state", "postal_code", "region",
)
ITEM_COLUMNS = ("row_id", "order_id", "product_key", "sales", "quantity", "discount", "profit")


@dataclass(frozen=True)
class LoadResult:
    loaded: DataFrame
    quarantine: DataFrame


def read_staging_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw staging export (headers as written by the exporting tool)."""
    from quarry.sources.files import read_csv

    schema = ", ".join(
        f"`{h}` {t.split()[1]}"
        for h, t in zip(STAGING_HEADERS, [p.strip() for p in STAGING_SCHEMA.split(",")])
    )
    raw = read_csv(spark, path, schema)
    return raw.withColumnsRenamed(STAGING_HEADERS)


def load_staging_rows(staging: DataFrame) -> LoadResult:
    """Parse both dates strictly; rows with a bad date go to the quarantine.

    Loaded rows keep every value unchanged except the two dates, which become
    ``date``.  Quarantined rows keep their text and name the failed column(s).
    """
    parsed = staging.withColumn("__order_date", parse_us_date(F.col("order_date"))).withColumn(
        "__ship_date", parse_us_date(F.col("ship_date"))
    )
    ok = F.col("__order_date").isNotNull() & F.col("__ship_date").isNotNull()
    loaded = (
        parsed.filter(ok)
        .withColumn("order_date", F.col("__order_date"))
        .withColumn("ship_date", F.col("__ship_date"))
        .drop("__order_date", "__ship_date")
    )
    failed = F.concat_ws(
        ",",
        F.when(F.col("__order_date").isNull(), F.lit("order_date")),
        F.when(F.col("__ship_date").isNull(), F.lit("ship_date")),
    )
    quarantine = (
        parsed.filter(~ok).withColumn("failed_column", failed).drop("__order_date", "__ship_date")
    )
    return LoadResult(loaded, quarantine)


@dataclass(frozen=True)
class LoadReport:
    read: int
    loaded: int
    quarantined: int


def _append_once(rows: DataFrame, table_dir: str, load_id: str) -> int:
    """Write a load's rows to the table unless a finished write of that load is there; their number."""
    spark, path = rows.sparkSession, f"{table_dir.rstrip('/')}/{load_id}"
    if latest_version(spark, path) is None:
        rows.write.parquet(version_path(path, time.time_ns()))
    return read_version(spark, path, latest_version(spark, path)).count()


def append_staging(
    staging: DataFrame, table_dir: str, quarantine_dir: str, load_id: str | None = None
) -> LoadReport:
    """Load the export: good rows go to the staging table, bad ones to the quarantine.

    A load stopped half-way is run again under the same ``load_id``: parts
    that it had finished stay, unfinished ones are written anew and never
    read, so no row is doubled or lost.  The report counts this load's rows.
    """
    result, load_id = load_staging_rows(staging), load_id or uuid.uuid4().hex
    loaded = _append_once(result.loaded, table_dir, load_id)
    quarantined = _append_once(result.quarantine, quarantine_dir, load_id)
    report = LoadReport(staging.count(), loaded, quarantined)
    logger.info("staging load %s: %s", load_id, report)
    return report


def read_loads(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows that finished loads have appended to a staging or quarantine table."""
    loads = [(path, latest_version(spark, path)) for path in subfolders(spark, table_dir)]
    return spark.read.parquet(*[version_path(path, v) for path, v in loads if v is not None])


def latest_lines(rows: DataFrame) -> DataFrame:
    """One line per row_id (the greatest version if several differ), typed as the star."""
    per_id = rows.groupBy("row_id").agg(
        F.max(F.struct(*[c for c in rows.columns if c != "row_id"])).alias("__r")
    )
    return per_id.select("row_id", "__r.*")


def _latest_attributes(rows: DataFrame, key: str, attributes) -> DataFrame:
    """Per key, the attributes of its row with the largest row_id (map-side combined)."""
    return rows.groupBy(key).agg(
        F.max(F.struct("row_id", *attributes)).alias("__a")
    ).select(key, *[F.col(f"__a.{a}").alias(a) for a in attributes])


def _typed_items(lines: DataFrame) -> DataFrame:
    return lines.select(
        "row_id",
        "order_id",
        "product_key",
        double_to_decimal(F.col("sales"), 15, 4).alias("sales"),
        F.col("quantity").try_cast("int").alias("quantity"),
        double_to_decimal(F.col("discount"), 5, 4).alias("discount"),
        double_to_decimal(F.col("profit"), 15, 4).alias("profit"),
    )


def _attach_product_key(lines: DataFrame, products: DataFrame) -> DataFrame:
    renamed = products.select(
        "product_key", *[F.col(a).alias(f"__p_{a}") for a in PRODUCT_ATTRIBUTES]
    )
    cond = [lines[a].eqNullSafe(renamed[f"__p_{a}"]) for a in PRODUCT_ATTRIBUTES]
    return lines.join(renamed, cond).drop(*[f"__p_{a}" for a in PRODUCT_ATTRIBUTES])


def normalize_sales_star(loaded: DataFrame, **range_options) -> RetailStar:
    """Split loaded staging rows into the four star tables.

    Identical repeated rows count once.  Products are the distinct
    combinations of the four product attributes, keyed 1..P in attribute
    order (a distributed row number, so keys are the same on every re-run).
    Customers and orders take the attributes of their row with the largest
    ``row_id``.
    """
    products = global_row_number(
        loaded.select(*PRODUCT_ATTRIBUTES).distinct(),
        [asc(a) for a in PRODUCT_ATTRIBUTES],
        "product_key",
        **range_options,
    ).select(F.col("product_key").cast("bigint"), *PRODUCT_ATTRIBUTES)
    customers = _latest_attributes(loaded, "customer_id", CUSTOMER_ATTRIBUTES)
    orders = _latest_attributes(loaded, "order_id", ORDER_ATTRIBUTES)
    lines = latest_lines(loaded)
    items = _typed_items(_attach_product_key(lines, products))
    return RetailStar(customers=customers, products=products, orders=orders, items=items)


def publish_star(
    star: RetailStar, folder: str, approve: Callable[[RetailStar], bool] | None = None
) -> DataFrame:
    """Publish the four tables as one new version of the warehouse; row counts per table.

    Parents are written before children, always to a new version folder, so
    ``star`` may itself come from ``folder``.  The table of row counts is
    written last and makes the version visible: after a stop, readers still
    see the version before it, and a re-run publishes a whole new one.
    ``approve`` may inspect the written tables first; if it says no, the new
    version stays invisible.
    """
    spark = star.items.sparkSession
    version = max(time.time_ns() // 1000, (latest_version(spark, f"{folder}/_published") or 0) + 1)
    counts = []
    for name, df in (
        ("store_customers", star.customers),
        ("store_products", star.products),
        ("store_orders", star.orders),
        ("store_order_items", star.items),
    ):
        path = f"{version_path(folder, version)}/{name}.parquet"
        df.write.parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    logger.info("warehouse version %d: %s", version, dict(counts))
    summary = spark.createDataFrame(counts, "table_name string, row_count bigint")
    if approve and not approve(load_retail_star(spark, version_path(folder, version))):
        logger.warning("warehouse version %d failed its checks and was not published", version)
        return summary
    write_version(summary.coalesce(1), f"{folder}/_published", version)
    return summary


def read_published_star(spark: SparkSession, folder: str) -> RetailStar:
    """The newest complete version of a published warehouse."""
    version = latest_version(spark, f"{folder}/_published")
    if version is None:
        raise ValueError(f"no warehouse published in {folder}")
    return load_retail_star(spark, version_path(folder, version))


def assign_keys(
    df: DataFrame, order_by: Sequence[str], name: str = "key", start: int = 1, **range_options
) -> DataFrame:
    """Surrogate keys ``start, start+1, ...`` in ``order_by`` order (a distributed row number)."""
    numbered = global_row_number(df, [asc(c) for c in order_by], "__n", **range_options)
    return numbered.withColumn(name, (F.col("__n") + (start - 1)).cast("bigint")).drop("__n")


def continue_keys(
    existing: DataFrame, new_rows: DataFrame, key: str, order_by: Sequence[str], **range_options
) -> DataFrame:
    """Number ``new_rows`` after the largest ``key`` of ``existing`` (1 if empty)."""
    top = existing.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    numbered = global_row_number(new_rows, [asc(c) for c in order_by], "__n", **range_options)
    return numbered.withColumn(key, (top + F.col("__n")).cast("bigint")).drop("__n")


def migrate_tables(
    spark: SparkSession, source_dir: str, target_dir: str, tables: Sequence[str] = (
        "store_customers", "store_products", "store_orders", "store_order_items",
    )
) -> DataFrame:
    """Copy tables between data folders, parents first; row counts on both sides."""
    rows = []
    for t in tables:
        src = read_table(spark, source_dir, t)
        dst = f"{target_dir}/{t}.parquet"
        src.write.mode("overwrite").parquet(dst)
        rows.append((t, src.count(), spark.read.parquet(dst).count()))
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, target_rows bigint")


def _without(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not in ``known``; a missing key is a key like any other."""
    there = known.select(F.col(key).alias("__known"))
    return rows.join(there, rows[key].eqNullSafe(there["__known"]), "left_anti")


def merge_staging_into_star(star: RetailStar, loaded: DataFrame, **range_options) -> RetailStar:
    """Upsert loaded staging rows into an existing star.

    * Products equal on all four attributes keep the warehouse key; other
      products get new keys after the warehouse maximum, in attribute order.
    * Customers and orders already in the warehouse keep their attributes; new
      ones take those of their staging row with the largest ``row_id``.
    * Items: a staging line replaces the warehouse line with the same
      ``row_id``; other warehouse lines stay as they are.

    Deterministic, so re-running on the merged star gives the same tables.
    """
    staged_products = loaded.select(*PRODUCT_ATTRIBUTES).distinct()
    known = star.products.select(
        "product_key", *[F.col(a).alias(f"__k_{a}") for a in PRODUCT_ATTRIBUTES]
    )
    cond = [staged_products[a].eqNullSafe(known[f"__k_{a}"]) for a in PRODUCT_ATTRIBUTES]
    new_products = staged_products.join(known, cond, "left_anti")
    max_key = star.products.agg(F.coalesce(F.max("product_key"), F.lit(0))).scalar()
    numbered = global_row_number(
        new_products, [asc(a) for a in PRODUCT_ATTRIBUTES], "__n", **range_options
    )
    added = numbered.select(
        (max_key + F.col("__n")).cast("bigint").alias("product_key"), *PRODUCT_ATTRIBUTES
    )
    products = star.products.select("product_key", *PRODUCT_ATTRIBUTES).unionByName(added)

    new_customers = _without(
        _latest_attributes(loaded, "customer_id", CUSTOMER_ATTRIBUTES), star.customers, "customer_id"
    )
    customers = star.customers.select("customer_id", *CUSTOMER_ATTRIBUTES).unionByName(
        new_customers
    )
    new_orders = _without(_latest_attributes(loaded, "order_id", ORDER_ATTRIBUTES), star.orders, "order_id")
    orders = star.orders.select("order_id", *ORDER_ATTRIBUTES).unionByName(new_orders)

    staged_items = _typed_items(_attach_product_key(latest_lines(loaded), products))
    kept = star.items.select(*ITEM_COLUMNS).join(
        staged_items.select("row_id"), "row_id", "left_anti"
    )
    items = kept.unionByName(staged_items)
    return RetailStar(customers=customers, products=products, orders=orders, items=items)


def merge_checks(star: RetailStar, loaded: DataFrame, merged: RetailStar) -> DataFrame:
    """Row counts and measure totals that ``merged`` must have, from the former star and the loaded rows."""

    def rows(name: str, before: DataFrame, keys: Sequence[str], after: DataFrame) -> DataFrame:
        known = before.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
        new = loaded.select(*keys).distinct()
        added = new.join(known, [new[k].eqNullSafe(known[f"__k_{k}"]) for k in keys], "left_anti")
        parts = [(before, 1, 0), (added, 1, 0), (after, 0, 1)]
        return _both_sides(f"rows:{name}", [(d.select(F.lit(1).alias("value")), e, p) for d, e, p in parts])

    lines = latest_lines(loaded)
    staged = materialize(_typed_items(lines.withColumn("product_key", F.lit(0))))
    others = star.items.join(staged.select("row_id"), "row_id", "left_anti")
    checks = [
        rows("customers", star.customers, ["customer_id"], merged.customers),
        rows("products", star.products, PRODUCT_ATTRIBUTES, merged.products),
        rows("orders", star.orders, ["order_id"], merged.orders),
        rows("order_items", star.items, ["row_id"], merged.items),
    ]
    for measure in ("sales", "quantity", "discount", "profit"):
        parts = [(staged, 1, 0), (others, 1, 0), (merged.items, 0, 1)]
        sides = [(d.select(F.col(measure).alias("value")), e, p) for d, e, p in parts]
        checks.append(_both_sides(f"total:{measure}", sides))
    return reduce(DataFrame.unionByName, checks)


def _both_sides(name: str, parts: Sequence[tuple[DataFrame, int, int]]) -> DataFrame:
    """One check: the sum of ``value`` over the expected parts against that over the published ones."""
    money = "decimal(38,4)"
    sums = reduce(
        DataFrame.unionByName,
        [
            d.agg(F.coalesce(F.sum(F.col("value").cast("decimal(28,4)")), F.lit(0)).cast(money).alias("value"))
            .withColumns({"e": F.lit(e), "p": F.lit(p)})
            for d, e, p in parts
        ],
    )
    both = sums.agg(
        F.sum(F.when(F.col("e") == 1, F.col("value"))).cast(money).alias("expected"),
        F.sum(F.when(F.col("p") == 1, F.col("value"))).cast(money).alias("published"),
    )
    return both.select(F.lit(name).alias("check_name"), "*", (F.col("expected") == F.col("published")).alias("passed"))


def load_verified(star: RetailStar, loaded: DataFrame, folder: str) -> DataFrame:
    """Merge, check and publish a load; the checks.  If one fails, the former star stays published."""
    checks = []

    def approve(written: RetailStar) -> bool:
        checks.append(materialize(merge_checks(star, loaded, written)))
        return checks[0].filter("NOT passed").isEmpty()

    publish_star(merge_staging_into_star(star, loaded), folder, approve)
    return checks[0]


def reconcile_totals(source: DataFrame, target: DataFrame) -> DataFrame:
    """Totals of sales, quantity, discount and profit on both sides, over shared row_ids.

    ``source`` is loaded staging rows with identical copies removed (money
    rounded to four places); ``target`` the warehouse items.  Four rows:
    measure, source_total, target_total and target minus source.
    """
    measures = ("sales", "quantity", "discount", "profit")
    src = source.select(
        "row_id",
        double_to_decimal(F.col("sales"), 15, 4).alias("sales"),
        F.col("quantity"),
        double_to_decimal(F.col("discount"), 5, 4).alias("discount"),
        double_to_decimal(F.col("profit"), 15, 4).alias("profit"),
    )
    tgt = target.select("row_id", *measures)
    src_shared = src.join(tgt.select("row_id").distinct(), "row_id", "left_semi")
    tgt_shared = tgt.join(src.select("row_id").distinct(), "row_id", "left_semi")
    money = "decimal(38,4)"

    def totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.agg(
            *[
                F.coalesce(F.sum(F.col(m).cast(money)), F.lit(0).cast(money)).cast(money).alias(f"{prefix}{m}")
                for m in measures
            ]
        )

    s_tot = totals(src_shared, "s_").select(F.struct("*").alias("x")).scalar()
    t_tot = totals(tgt_shared, "t_").select(F.struct("*").alias("x")).scalar()
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    s_tot.getField(f"s_{m}").alias("source_total"),
                    t_tot.getField(f"t_{m}").alias("target_total"),
                )
                for m in measures
            ]
        )
    )
    both = source.sparkSession.range(1)
    return both.select(stacked.alias("r")).select(
        "r.measure",
        "r.source_total",
        "r.target_total",
        (F.col("r.target_total") - F.col("r.source_total")).cast(money).alias("difference"),
    )


# ---------------------------------------------------------------- movies and bank file

MOVIE_COLUMNS = (
    "movie_title", "release_date", "wikipedia_url", "genre", "director_1", "director_2",
    "cast_1", "cast_2", "cast_3", "cast_4", "cast_5", "budget", "revenue",
)


def load_movies(raw: DataFrame, after: int = 0) -> DataFrame:
    """Money text to ``decimal(15,2)``, date text to dates, plus a distinct ``id`` above ``after``.

    Pass the result through ``materialize`` before writing it to several
    targets, so that every target receives the same ids.
    """
    return raw.select(
        (F.monotonically_increasing_id() + F.lit(after + 1)).alias("id"),
        "movie_title",
        parse_release_date(F.col("release_date")).alias("release_date"),
        *[c for c in MOVIE_COLUMNS[2:11]],
        parse_money(F.col("budget")).alias("budget"),
        parse_money(F.col("revenue")).alias("revenue"),
    )


def load_movies_to_targets(raw: DataFrame, targets, batch_size: int = 500) -> list[WriteOutcome]:
    """Load the movie file once and append the same rows to every target.

    Ids continue after the largest id in any target.
    """
    present = [t for t in (read_target(raw.sparkSession, t) for t in targets) if t is not None]
    after = max((t.agg(F.max("id")).first()[0] or 0 for t in present), default=0)
    outcomes = write_many(materialize(load_movies(raw, after)), targets, batch_size)
    for outcome in outcomes:
        logger.info("movie load: %s", outcome)
    return outcomes


def load_with_sentinels(raw: DataFrame, extra_tokens=("?",)) -> DataFrame:
    """Tidy names (trim, lowercase, spaces to '_') and blank missing-value tokens."""
    renamed = raw.toDF(*[simple_name(c) for c in raw.columns])
    return blank_tokens(renamed, tuple(extra_tokens) + DEFAULT_NA_TOKENS)


# ---------------------------------------------------------------- jobs


def _staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staging export, read with its declared schema."""
    return spark.read.schema(STAGING_SCHEMA).parquet(table_path(base_dir, "store_staging_rows"))


def _as_text(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A raw file read with a declared schema in which every column is text."""
    path = table_path(base_dir, table)
    columns = spark.read.parquet(path).columns
    return spark.read.schema(", ".join(f"`{c}` string" for c in columns)).parquet(path)


def load_sales_staging_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the export to a new staging table, bad dates to its quarantine; the table's rows."""
    folder = new_folder(spark, "staging")
    append_staging(_staging(spark, base_dir), f"{folder}/loaded", f"{folder}/quarantine")
    return read_loads(spark, f"{folder}/loaded")


def staging_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging rows held back by the load because a date is missing or impossible."""
    return load_staging_rows(_staging(spark, base_dir)).quarantine


def normalize_sales_star_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the loaded staging rows into a new warehouse; its order items."""
    folder = new_folder(spark, "star")
    publish_star(normalize_sales_star(load_staging_rows(_staging(spark, base_dir)).loaded), folder)
    return read_published_star(spark, folder).items


def merge_staging_into_star_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the warehouse with the loaded staging rows upserted; its order items."""
    folder = new_folder(spark, "merged-star")
    loaded = load_staging_rows(_staging(spark, base_dir)).loaded
    publish_star(merge_staging_into_star(load_retail_star(spark, base_dir), loaded), folder)
    return read_published_star(spark, folder).items


def verified_warehouse_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the staging export into a warehouse that is published only if its checks hold; the checks."""
    folder = new_folder(spark, "verified-star")
    staging = new_folder(spark, "verified-staging")
    append_staging(_staging(spark, base_dir), f"{staging}/loaded", f"{staging}/quarantine")
    loaded = read_loads(spark, f"{staging}/loaded")
    return load_verified(load_retail_star(spark, base_dir), loaded, folder)


def reconcile_staging_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure totals of the staging export against the warehouse items for shared lines."""
    loaded = load_staging_rows(_staging(spark, base_dir)).loaded.dropDuplicates()
    return reconcile_totals(loaded, read_table(spark, base_dir, "store_order_items"))


def load_movie_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the parsed movie file, with ids, to two targets; the rows of the first."""
    folder = new_folder(spark, "movies")
    targets = [{"path": f"{folder}/first"}, {"path": f"{folder}/second"}]
    failed = [o for o in load_movies_to_targets(_as_text(spark, base_dir, "movie_catalog"), targets) if not o.ok]
    if failed:
        raise RuntimeError(f"movie load failed: {failed}")
    return read_target(spark, targets[0])


def load_bank_with_sentinels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the bank file, names tidied and missing-value tokens as NULL, to a new table; its rows."""
    target = {"path": new_folder(spark, "bank")}
    append_rows(load_with_sentinels(_as_text(spark, base_dir, "bank_accounts_raw")), target, batch_size=1000)
    return read_target(spark, target)


RECONCILE_STAGING_TOTALS_SQL = """
WITH src AS (
  SELECT DISTINCT * FROM store_staging_rows
  WHERE try_strptime(order_date, '%m/%d/%Y') IS NOT NULL
    AND try_strptime(ship_date, '%m/%d/%Y') IS NOT NULL
), s AS (
  SELECT row_id, CAST(sales AS DECIMAL(15,4)) AS sales, quantity,
         CAST(discount AS DECIMAL(5,4)) AS discount, CAST(profit AS DECIMAL(15,4)) AS profit
  FROM src WHERE row_id IN (SELECT row_id FROM store_order_items)
), t AS (
  SELECT * FROM store_order_items WHERE row_id IN (SELECT row_id FROM src)
), tot AS (
  SELECT (SELECT COALESCE(SUM(sales), 0) FROM s) AS s_sales,
         (SELECT COALESCE(SUM(quantity), 0) FROM s) AS s_quantity,
         (SELECT COALESCE(SUM(discount), 0) FROM s) AS s_discount,
         (SELECT COALESCE(SUM(profit), 0) FROM s) AS s_profit,
         (SELECT COALESCE(SUM(sales), 0) FROM t) AS t_sales,
         (SELECT COALESCE(SUM(quantity), 0) FROM t) AS t_quantity,
         (SELECT COALESCE(SUM(discount), 0) FROM t) AS t_discount,
         (SELECT COALESCE(SUM(profit), 0) FROM t) AS t_profit
)
SELECT m.measure, CAST(m.s AS DECIMAL(38,4)) AS source_total, CAST(m.t AS DECIMAL(38,4)) AS target_total,
       CAST(m.t - m.s AS DECIMAL(38,4)) AS difference
FROM tot, LATERAL (VALUES ('sales', s_sales, t_sales), ('quantity', s_quantity, t_quantity),
                          ('discount', s_discount, t_discount), ('profit', s_profit, t_profit)) m(measure, s, t)
"""

LOAD_SALES_STAGING_SQL = """
SELECT row_id, order_id,
       CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) AS order_date,
       CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE) AS ship_date,
       ship_mode, customer_id, customer_name, segment, country, city, state, postal_code,
       region, product_id, category, sub_category, product_name, sales, quantity, discount, profit
FROM store_staging_rows
WHERE try_strptime(order_date, '%m/%d/%Y') IS NOT NULL
  AND try_strptime(ship_date, '%m/%d/%Y') IS NOT NULL
"""

STAGING_QUARANTINE_SQL = """
SELECT *, concat_ws(',',
         CASE WHEN try_strptime(order_date, '%m/%d/%Y') IS NULL THEN 'order_date' END,
         CASE WHEN try_strptime(ship_date, '%m/%d/%Y') IS NULL THEN 'ship_date' END) AS failed_column
FROM store_staging_rows
WHERE try_strptime(order_date, '%m/%d/%Y') IS NULL OR try_strptime(ship_date, '%m/%d/%Y') IS NULL
"""
