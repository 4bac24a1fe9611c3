import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.money import format_metric, loss_flag, month_label
from quarry.plans import cleaning, quality, warehouse
from quarry.sources import catalog
from quarry.sources.tables import read_table


def test_catalog_table_and_listings(spark, scratch):
    name = "quarry_test_movies"
    catalog.create_table(
        spark, name, "id BIGINT, movie_title STRING", location=os.path.join(scratch, "movies")
    )
    listed = {r.table_name for r in catalog.list_tables(spark).collect()}
    assert name in listed
    df = spark.table(name)
    cols = catalog.list_columns(df, primary_key=["id"], identity=["id"]).collect()
    assert [(c.column_name, c.data_type, c.primary_key) for c in cols] == [
        ("id", "bigint", True),
        ("movie_title", "string", False),
    ]
    rows = spark.createDataFrame([(1, "A"), (2, "B")], "id long, movie_title string")  # made up
    outcomes = catalog.write_many(
        rows, [{"table": name}, {"path": os.path.join(scratch, "copy")}], batch_size=500
    )
    assert [o.ok for o in outcomes] == [True, True]
    assert spark.table(name).count() == 2
    counted = {r.table_name: r.row_count for r in catalog.list_tables(spark, with_rows=True).collect()}
    assert counted[name] == 2
    assert spark.read.parquet(os.path.join(scratch, "copy")).count() == 2
    ddl = catalog.table_ddl(spark, name)
    assert ddl.startswith("CREATE TABLE") and "movie_title STRING" in ddl
    spark.sql(f"DROP TABLE {name}")


def test_write_many_reports_each_target(spark, scratch):
    rows = spark.createDataFrame([(1,)], "id long")
    # A made-up database address that no driver serves.
    bad = {"jdbc": "jdbc:nosuchdriver://nowhere", "table": "t"}
    outcomes = catalog.write_many(rows, [bad, {"path": os.path.join(scratch, "ok")}])
    assert [o.ok for o in outcomes] == [False, True]
    assert outcomes[0].error


def test_display_formats(spark):
    # Made-up amounts.
    df = spark.createDataFrame([(1234.565, -3.0)], "x double, y double")
    r = df.select(
        format_metric(F.col("x"), "currency").alias("c"),
        format_metric(F.col("x"), "percent").alias("p"),
        format_metric(F.col("x"), "thousands").alias("t"),
        loss_flag(F.col("y")).alias("loss"),
        loss_flag(F.lit(0)).alias("zero"),
        month_label(F.lit(dt.date(2023, 7, 1))).alias("m"),
    ).first()
    assert r.c.startswith("$1,234.5") and r.p.endswith("%") and r.t == "1,235"
    assert r.loss is True and r.zero is False and r.m == "2023-07"


def test_parse_dates_strict_and_lenient(spark):
    # Made-up date text, one of it impossible.
    df = spark.createDataFrame([("7/1/2023",), ("2/30/2024",), (None,)], "d string")
    lenient = cleaning.parse_dates(df, ["d"], ["M/d/yyyy"]).collect()
    assert [r.d for r in lenient] == [dt.date(2023, 7, 1), None, None]
    with pytest.raises(ValueError):
        cleaning.parse_dates(df, ["d"], ["M/d/yyyy"], strict=True)


def test_key_checks(spark, sf001):
    staging = read_table(spark, sf001, "store_staging_rows")
    u = quality.key_uniqueness(staging, ["row_id"]).first()
    assert u.total_rows == staging.count()
    assert u.distinct_keys == staging.select("row_id").distinct().count()
    assert u.unique == (u.total_rows == u.distinct_keys)
    audit = quality.null_audit(staging, ["segment", "country"]).first()
    assert audit.null_segment == staging.filter(F.col("segment").isNull()).count()
    shape = quality.table_shape(staging).first()
    assert shape.column_count == 21 and shape.columns[0] == "row_id bigint"


def test_assign_and_continue_keys(spark, sf001):
    products = read_table(spark, sf001, "store_products")
    keyed = warehouse.assign_keys(
        products.select("product_id", "product_name"), ["product_id", "product_name"],
        ranges=12,
    )
    keys = sorted(r.key for r in keyed.collect())
    assert keys == list(range(1, products.count() + 1))
    fresh = spark.createDataFrame([("Z1",), ("Z2",)], "product_id string")  # made-up ids
    cont = warehouse.continue_keys(products, fresh, "product_key", ["product_id"]).collect()
    top = products.agg(F.max("product_key")).first()[0]
    assert sorted(r.product_key for r in cont) == [top + 1, top + 2]


def test_migrate_tables(spark, sf0001, scratch):
    counts = warehouse.migrate_tables(spark, sf0001, scratch).collect()
    assert [r.table_name for r in counts] == [
        "store_customers", "store_products", "store_orders", "store_order_items",
    ]
    assert all(r.source_rows == r.target_rows for r in counts)
    reconciled = warehouse.reconcile_totals(
        read_table(spark, scratch, "store_order_items").select(
            "row_id", F.col("sales").cast("double"), "quantity",
            F.col("discount").cast("double"), F.col("profit").cast("double"),
        ),
        read_table(spark, sf0001, "store_order_items"),
    ).collect()
    assert all(r.difference == 0 for r in reconciled)


def test_bank_csv_with_sentinels_round_trip(spark, sf001, scratch):
    """The bank file written as CSV and read back with a declared all-text schema
    and the missing-value tokens gives the same rows as the Parquet table."""
    from quarry.sources.files import all_text_schema, read_csv

    NULL_MARK = "\u0000null"  # marks a missing value in the written file

    raw = read_table(spark, sf001, "bank_accounts_raw")
    path = os.path.join(scratch, "bank_csv")
    (
        raw.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_MARK)
        .csv(path)
    )
    back = read_csv(spark, path, all_text_schema(raw.columns))
    back = back.select(
        *[F.when(F.col(c) == NULL_MARK, None).otherwise(F.col(c)).alias(c) for c in back.columns]
    )
    loaded_csv = warehouse.load_with_sentinels(back)
    loaded_table = warehouse.load_bank_with_sentinels_job(spark, sf001)
    assert loaded_csv.exceptAll(loaded_table).count() == 0
    assert loaded_table.exceptAll(loaded_csv).count() == 0


def test_release_materialized_removes_only_its_folders(spark, scratch):
    from quarry.session import materialize, release_materialized

    df = spark.range(10)
    kept = os.path.join(scratch, "kept")
    df.write.parquet(kept)
    assert materialize(df).count() == 10
    assert release_materialized(spark) >= 1
    assert release_materialized(spark) == 0
    assert spark.read.parquet(kept).count() == 10


def test_percentages_are_rounded_once(spark):
    from decimal import Decimal

    from quarry.functions.money import percent_of

    cases = [
        ("0.1000", "2000.0001", "0.00"), ("12344999.9999", "100000000.0000", "12.34"), ("1.0000", "800.0000", "0.13"),
        ("-1.0000", "800.0000", "-0.13"), ("1.0000", "-800.0000", "-0.13"), ("5.0000", "0.0000", None), ("0.0000", "3.0000", "0.00"),
    ]
    df = spark.createDataFrame([(Decimal(p), Decimal(r)) for p, r, _ in cases], "p decimal(25,4), r decimal(25,4)")
    got = [r[0] for r in df.select(percent_of(df.p, df.r)).collect()]
    assert got == [None if m is None else Decimal(m) for _, _, m in cases]


def test_snake_case_follows_its_rule():
    from quarry.functions.names import snake_case

    names = {
        "CustomerID": "customer_id", "Transaction_ID": "transaction_id", "Sub-Category": "sub_category",
        "Cast (1) ": "cast_1", "lifeExp": "life_exp", "row_id": "row_id", "HTTPServer2Go": "http_server2_go",
        "Größe m²": "größe_m²", "__": "", "A": "a",
    }
    assert {n: snake_case(n) for n in names} == names
