import datetime as dt
import os
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import quality, transactions, warehouse
from quarry.session import materialize
from quarry.sources.tables import RetailStar, load_retail_star, read_table
from tests.oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (warehouse.load_sales_staging_job, warehouse.LOAD_SALES_STAGING_SQL),
        (warehouse.staging_quarantine_job, warehouse.STAGING_QUARANTINE_SQL),
        (warehouse.reconcile_staging_totals_job, warehouse.RECONCILE_STAGING_TOTALS_SQL),
        (quality.key_range_job, quality.KEY_RANGE_SQL),
        (quality.staging_quality_audit_job, quality.STAGING_QUALITY_AUDIT_SQL),
        (quality.check_foreign_keys_job, quality.CHECK_FOREIGN_KEYS_SQL),
        (transactions.transaction_totals_job, transactions.TRANSACTION_TOTALS_SQL),
        (transactions.metric_series_job, transactions.METRIC_SERIES_SQL),
    ],
    ids=[
        "load_sales_staging",
        "staging_quarantine",
        "reconcile_staging_totals",
        "key_range",
        "staging_quality_audit",
        "check_foreign_keys",
        "transaction_totals",
        "metric_series",
    ],
)
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base).collect(), duck_rows(base, sql), tol=1e-6)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quarantine_plus_loaded_is_input(spark, request, folder):
    base = request.getfixturevalue(folder)
    staging = read_table(spark, base, "store_staging_rows")
    result = warehouse.load_staging_rows(staging)
    assert result.loaded.count() + result.quarantine.count() == staging.count()
    bad = result.quarantine.select("failed_column").distinct().collect()
    assert {r[0] for r in bad} <= {"order_date", "ship_date", "order_date,ship_date"}


def test_staging_load_writes_and_reports(spark, sf001, scratch):
    staging = read_table(spark, sf001, "store_staging_rows")
    report = warehouse.append_staging(
        staging, os.path.join(scratch, "staging"), os.path.join(scratch, "quarantine")
    )
    assert report.read == report.loaded + report.quarantined


def test_every_load_reports_its_own_rows(spark, sf001, scratch):
    staging = read_table(spark, sf001, "store_staging_rows")
    table, quarantine = os.path.join(scratch, "staging"), os.path.join(scratch, "quarantine")
    first = warehouse.append_staging(staging, table, quarantine, "monday")
    second = warehouse.append_staging(staging, table, quarantine, "tuesday")
    assert first == second
    assert warehouse.read_loads(spark, table).count() == 2 * first.loaded
    assert warehouse.read_loads(spark, quarantine).count() == 2 * first.quarantined


def test_a_stopped_load_runs_again_without_doubled_or_lost_rows(spark, sf001, scratch):
    staging = read_table(spark, sf001, "store_staging_rows")
    # Made up for the test: the quarantine folder cannot be written, so the load stops between the tables.
    table, blocked = os.path.join(scratch, "staging"), os.path.join(scratch, "blocked")
    open(blocked, "w").close()
    with pytest.raises(Exception):
        warehouse.append_staging(staging, table, blocked, "monday")
    report = warehouse.append_staging(staging, table, os.path.join(scratch, "quarantine"), "monday")
    assert report.read == report.loaded + report.quarantined
    assert warehouse.read_loads(spark, table).count() == report.loaded


def test_a_stopped_merge_keeps_the_published_warehouse(spark, sf0001, scratch):
    folder = os.path.join(scratch, "warehouse")
    warehouse.publish_star(load_retail_star(spark, sf0001), folder)
    loaded = warehouse.load_staging_rows(read_table(spark, sf0001, "store_staging_rows")).loaded
    before = warehouse.read_published_star(spark, folder)
    merged = warehouse.merge_staging_into_star(before, loaded)
    # Made up for the test: the items fail after their parents were written.
    broken = merged.items.withColumn("quantity", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception):
        warehouse.publish_star(replace(merged, items=broken), folder)
    still = warehouse.read_published_star(spark, folder)
    assert still.items.count() == before.items.count() and still.orders.count() == before.orders.count()
    counts = {r.table_name: r.row_count for r in warehouse.publish_star(merged, folder).collect()}
    merged = warehouse.read_published_star(spark, folder)
    again = {
        r.table_name: r.row_count
        for r in warehouse.publish_star(warehouse.merge_staging_into_star(merged, loaded), folder).collect()
    }
    assert counts == again and counts["store_order_items"] > before.items.count()
    twice = warehouse.read_published_star(spark, folder)
    for name in ("customers", "products", "orders", "items"):
        left, right = getattr(merged, name), getattr(twice, name)
        assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_movies_go_to_both_targets_and_ids_continue(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "movie_catalog")
    targets = [{"path": os.path.join(scratch, "a")}, {"path": os.path.join(scratch, "b")}]
    for _ in range(2):
        assert [o.ok for o in warehouse.load_movies_to_targets(raw, targets)] == [True, True]
    a, b = (spark.read.parquet(t["path"]) for t in targets)
    assert a.count() == 2 * raw.count() == a.select("id").distinct().count()
    assert a.exceptAll(b).isEmpty()


def test_staging_csv_round_trip(spark, sf001, scratch):
    """The raw export read from CSV with its declared schema equals the table."""
    staging = read_table(spark, sf001, "store_staging_rows")
    headers = dict(zip(warehouse.STAGING_HEADERS.values(), warehouse.STAGING_HEADERS))
    path = os.path.join(scratch, "export")
    (
        staging.withColumnsRenamed(headers)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    back = warehouse.read_staging_csv(spark, path)
    assert back.columns == staging.columns
    assert back.exceptAll(staging).count() == 0 and staging.exceptAll(back).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_normalized_star_restores_rows(spark, request, folder):
    base = request.getfixturevalue(folder)
    loaded = warehouse.load_staging_rows(read_table(spark, base, "store_staging_rows")).loaded
    star = warehouse.normalize_sales_star(loaded, ranges=16)
    distinct = loaded.dropDuplicates()
    assert star.items.count() == distinct.select("row_id").distinct().count()
    keys = [r.product_key for r in star.products.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    assert star.customers.count() == distinct.select("customer_id").distinct().count()
    joined = (
        star.items.join(star.products, "product_key")
        .join(star.orders, "order_id")
        .join(star.customers, "customer_id")
    )
    single = distinct.groupBy("row_id").count().filter("count = 1").select("row_id")
    # Rows whose order and customer attributes agree are restored exactly.
    agree = distinct.join(
        quality.check_constraints(distinct)
        .filter(F.col("rule").startswith("conflict"))
        .select("row_id"),
        "row_id",
        "left_anti",
    ).join(single, "row_id")
    restored = joined.select(
        "row_id", "order_id", "customer_id", "product_id", "category", "quantity", "order_date"
    )
    original = agree.select(
        "row_id", "order_id", "customer_id", "product_id", "category",
        F.col("quantity").cast("int"), "order_date",
    )
    assert original.exceptAll(restored).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merge_upserts_lines_and_continues_keys(spark, request, folder):
    base = request.getfixturevalue(folder)
    star = load_retail_star(spark, base)
    loaded = warehouse.load_staging_rows(read_table(spark, base, "store_staging_rows")).loaded
    merged = warehouse.merge_staging_into_star(star, loaded, ranges=16)
    items = merged.items
    ids = star.items.select("row_id").union(loaded.select("row_id")).distinct().count()
    assert items.count() == ids
    assert items.select("row_id").distinct().count() == ids
    max_key = star.products.agg(F.max("product_key")).first()[0]
    new_keys = merged.products.filter(F.col("product_key") > max_key).count()
    assert merged.products.count() == star.products.count() + new_keys
    assert merged.products.select("product_key").distinct().count() == merged.products.count()
    # Staging values win for shared lines.
    staged = loaded.dropDuplicates().groupBy("row_id").agg(F.max("quantity").alias("q"))
    check = items.join(staged, "row_id").filter(F.col("quantity") != F.col("q"))
    multi = loaded.dropDuplicates().groupBy("row_id").count().filter("count > 1").count()
    if multi == 0:
        assert check.count() == 0
    # Re-running on the merged star gives the same items.
    again = warehouse.merge_staging_into_star(merged, loaded, ranges=16).items
    assert again.exceptAll(items).count() == 0 and items.exceptAll(again).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_constraints_against_pandas(spark, request, folder):
    base = request.getfixturevalue(folder)
    loaded = warehouse.load_staging_rows(read_table(spark, base, "store_staging_rows")).loaded
    rows = loaded.dropDuplicates()
    got = {(r.row_id, r.rule) for r in quality.check_constraints(rows).collect()}
    df = rows.toPandas()
    expected = set()
    for c in df.columns:
        if c not in ("segment", "country"):
            expected |= {(i, f"not_null:{c}") for i in df.loc[df[c].isna(), "row_id"]}
    for c in df.columns:
        if df[c].dtype == object and isinstance(df[c].dropna().iloc[0] if df[c].notna().any() else "", str):
            limit = quality.TEXT_LIMITS.get(c, 100)
            long = df[c].map(lambda v: isinstance(v, str) and len(v) > limit)
            expected |= {(i, f"length:{c}") for i in df.loc[long, "row_id"]}
    counts = df["row_id"].value_counts()
    expected |= {(i, "duplicate:row_id") for i in counts[counts > 1].index}
    for key, attrs, rule in [
        ("customer_id", quality.CUSTOMER_ATTRIBUTES, "conflict:customer"),
        ("order_id", quality.ORDER_ATTRIBUTES, "conflict:order"),
    ]:
        versions = df[[key, *attrs]].astype(str).drop_duplicates().groupby(key).size()
        bad = set(versions[versions > 1].index)
        expected |= {(i, rule) for i in df.loc[df[key].astype(str).isin(bad), "row_id"]}
    assert got == expected


def test_check_constraints_tells_copies_from_other_rows(spark, sf0001):
    first = warehouse.load_staging_rows(read_table(spark, sf0001, "store_staging_rows")).loaded.limit(1).toPandas()
    # Made-up lines: copies (one by the sign of its zero), and ids whose rows differ in where a value is missing.
    changes = [
        {"row_id": 1, "profit": 0.0}, {"row_id": 1, "profit": -0.0},
        {"row_id": 2, "segment": "x", "country": None}, {"row_id": 2, "segment": None, "country": "x"},
        {"row_id": 3, "country": None}, {"row_id": 3, "country": None},
        {"row_id": None, "quantity": 1}, {"row_id": None, "quantity": 2},
    ]
    schema = warehouse.load_staging_rows(read_table(spark, sf0001, "store_staging_rows")).loaded.schema
    rows = spark.createDataFrame([tuple((first.iloc[0].to_dict() | c)[f] for f in schema.names) for c in changes], schema)
    for lines in (rows, rows.dropDuplicates()):
        got = [(r.row_id, r.rule) for r in quality.check_constraints(lines).collect()]
        assert len(got) == len(set(got))
        assert {i for i, rule in got if rule == "duplicate:row_id"} == {2, None}
        assert {i for i, rule in got if rule == "conflict:customer"} == {1, 2, 3, None}
        assert [i for i, rule in got if rule == "not_null:row_id"] == [None]
    assert quality.check_constraints(rows.limit(0)).isEmpty()


def test_lookup_transactions_first_stored_row(spark, odd, sf001):
    for base in (odd, sf001):
        df = pd.read_parquet(os.path.join(base, "supply_transactions.parquet"))
        ids = list(df["Transaction_ID"].iloc[:5]) + ["TXN-NOPE", "TXN-100003"]
        from quarry.sources.tables import with_stored_order

        got = {
            r.transaction_id: r
            for r in transactions.lookup_transactions(
                with_stored_order(read_table(spark, base, "supply_transactions")), ids
            ).collect()
        }
        assert len(got) == len(set(ids))
        for i in set(ids):
            rows = df[df["Transaction_ID"] == i]
            if rows.empty:
                assert got[i].found is False and got[i].region is None
            else:
                first = rows.iloc[0]
                assert got[i].found and got[i].region == first["Region"]
                gross = first["Quantity"] * first["Unit_Price"]
                if pd.isna(gross):
                    assert got[i].gross_revenue is None
                else:
                    assert abs(got[i].gross_revenue - gross) < 1e-9


def test_movie_and_bank_loaders(spark, sf001):
    # Made-up raw values covering each accepted and rejected form.
    raw = spark.createDataFrame(
        [
            ("A", "2016-06-24", "$8,554,000.00", "unknown"),
            ("B", "June 24, 2016", "$ 8,634,502", ""),
            ("C", "6/24/2016", " 1234.567 ", None),
            ("D", "2016", "abc", "$1,000"),
            ("E", "TBA", None, "12.005"),
            ("F", "2/30/2016", "-5", "1e5"),
            ("G", " 6/24/2016", "$.5", "5."),
        ],
        "movie_title string, release_date string, budget string, revenue string",
    )
    for c in warehouse.MOVIE_COLUMNS[2:11]:
        raw = raw.withColumn(c, F.lit("x"))
    got = {r.movie_title: r for r in warehouse.load_movies(raw).collect()}
    import datetime as dt
    from decimal import Decimal

    assert got["A"].release_date == dt.date(2016, 6, 24) and got["A"].budget == Decimal("8554000.00")
    assert got["A"].revenue is None
    assert got["B"].release_date == dt.date(2016, 6, 24) and got["B"].budget == Decimal("8634502.00")
    assert got["C"].release_date == dt.date(2016, 6, 24) and got["C"].budget == Decimal("1234.57")
    assert got["D"].release_date is None and got["D"].budget is None
    assert got["D"].revenue == Decimal("1000.00")
    assert got["E"].release_date is None and got["E"].revenue == Decimal("12.01")
    assert got["F"].release_date is None and got["F"].budget == Decimal("-5.00")
    assert got["F"].revenue is None
    assert (got["G"].release_date, got["G"].budget, got["G"].revenue) == (None, None, None)
    bank = warehouse.load_bank_with_sentinels_job(spark, sf001)
    assert bank.columns == [
        "customerid", "age", "balance", "creditscore", "employmentstatus", "city", "accountopenedat",
    ]
    raw_bank = pd.read_parquet(os.path.join(sf001, "bank_accounts_raw.parquet"))
    tokens = {"?"} | set(warehouse.DEFAULT_NA_TOKENS)
    expected_nulls = raw_bank.apply(lambda s: s.isna() | s.isin(tokens)).sum().tolist()
    got_nulls = bank.select([F.count_if(F.col(c).isNull()) for c in bank.columns]).first()
    assert list(got_nulls) == expected_nulls


def test_row_counts(spark, sf001):
    got = {r.table_name: r for r in quality.row_counts_job(spark, sf001).collect()}
    assert set(got) == set(quality.LOADED_TABLES)
    for t in quality.LOADED_TABLES:
        df = pd.read_parquet(os.path.join(sf001, f"{t}.parquet"))
        assert got[t].row_count == len(df) and got[t].column_count == len(df.columns)


def _money_text(v):
    import re
    from decimal import ROUND_HALF_UP, Decimal

    if v is None:
        return None
    s = v.replace("$", "").replace(",", "").strip()
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", s):
        return None
    return Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _release_text(v):
    import re

    if v is None:
        return None
    s = v.strip()
    for pattern, fmt in (
        (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
        (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
        (r"[A-Za-z]+ \d{1,2}, \d{4}", "%B %d, %Y"),
    ):
        if re.fullmatch(pattern, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_movie_catalog_against_python_rules(spark, request, folder):
    base = request.getfixturevalue(folder)
    raw = pd.read_parquet(os.path.join(base, "movie_catalog.parquet"))
    got = warehouse.load_movie_catalog_job(spark, base).toPandas()
    assert len(got) == len(raw) and got["id"].is_unique
    expected = sorted(
        (r.movie_title, str(r.wikipedia_url), str(_release_text(r.release_date)),
         str(_money_text(r.budget)), str(_money_text(r.revenue)))
        for r in raw.itertuples()
    )
    actual = sorted(
        (r.movie_title, str(r.wikipedia_url), str(r.release_date if r.release_date is not None else None),
         str(r.budget), str(r.revenue))
        for r in got.itertuples()
    )
    assert actual == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_before_after_cleaning_against_pandas(spark, request, folder):
    from quarry.functions.names import clean_names
    from quarry.plans import cleaning, profiling

    base = request.getfixturevalue(folder)
    raw = pd.read_parquet(os.path.join(base, "bank_accounts_raw.parquet"))
    raw.columns = clean_names(raw.columns)
    after = cleaning.clean_bank_accounts(spark, base).toPandas()
    got = {r.column_name: r for r in profiling.profile_before_after_cleaning_job(spark, base).collect()}
    assert set(got) == set(raw.columns) | set(after.columns)
    for c in raw.columns:
        r = got[c]
        assert r.rows_before == len(raw) and r.missing_before == raw[c].isna().sum()
        assert r.distinct_before == raw[c].dropna().nunique()
    for c in after.columns:
        r = got[c]
        assert r.rows_after == len(after) and r.missing_after == after[c].isna().sum()
        assert r.distinct_after == after[c].dropna().nunique()
        if c != "account_opened_at":  # timestamps are not filled
            assert r.missing_after == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_verified_load_passes_its_checks(spark, request, folder):
    checks = warehouse.verified_warehouse_load_job(spark, request.getfixturevalue(folder)).collect()
    assert len({c.check_name for c in checks}) == len(checks) == 8
    assert all(c.passed for c in checks)


def test_a_failed_check_keeps_the_former_warehouse(spark, sf0001, scratch):
    folder, star = os.path.join(scratch, "warehouse"), load_retail_star(spark, sf0001)
    warehouse.publish_star(star, folder)
    warehouse.publish_star(replace(star, items=star.items.limit(1)), folder, approve=lambda written: False)
    assert warehouse.read_published_star(spark, folder).items.count() == star.items.count()
    # A line missing from the merged star shows in its count.
    loaded = warehouse.load_staging_rows(read_table(spark, sf0001, "store_staging_rows")).loaded
    merged = warehouse.merge_staging_into_star(star, loaded)
    short = replace(merged, items=merged.items.filter(F.col("row_id") != star.items.first().row_id))
    found = {c.check_name: c.passed for c in warehouse.merge_checks(star, loaded, short).collect()}
    assert not found["rows:order_items"] and found["rows:orders"]


def test_rows_without_ids_are_merged_once(spark, sf0001):
    star = load_retail_star(spark, sf0001)
    loaded = warehouse.load_staging_rows(spark.read.parquet(f"{sf0001}/store_staging_rows.parquet")).loaded
    blank = F.when(F.col("row_id") % 3 > 0, F.col("customer_id")).alias("customer_id")
    loaded = loaded.withColumns({"customer_id": blank, "order_id": F.when(F.col("row_id") % 5 > 0, F.col("order_id"))})
    once = warehouse.merge_staging_into_star(star, loaded)
    once = RetailStar(*(materialize(t) for t in (once.customers, once.products, once.orders, once.items)))
    twice = warehouse.merge_staging_into_star(once, loaded)
    assert once.customers.filter("customer_id IS NULL").count() == once.orders.filter("order_id IS NULL").count() == 1
    for name in ("customers", "products", "orders", "items"):
        assert getattr(twice, name).count() == getattr(once, name).count()


def test_padded_dates_are_quarantined(spark, sf0001):
    rows = spark.read.schema(warehouse.STAGING_SCHEMA).parquet(f"{sf0001}/store_staging_rows.parquet").limit(4)
    padded = rows.withColumn("order_date", F.concat(F.lit(" "), "order_date"))
    result = warehouse.load_staging_rows(padded)
    assert result.loaded.isEmpty() and result.quarantine.count() == 4
