import os

import numpy as np
import pandas as pd
import pytest

from quarry.plans import profiling
from tests.oracle import assert_same_rows, duck_rows


def _pandas(base, table):
    return pd.read_parquet(os.path.join(base, f"{table}.parquet"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (profiling.missing_counts_job, profiling.MISSING_COUNTS_SQL),
        (profiling.describe_numeric_job, profiling.DESCRIBE_NUMERIC_SQL),
        (profiling.profile_correlations_job, profiling.PROFILE_CORRELATIONS_SQL),
    ],
    ids=["missing_counts", "describe_numeric", "profile_correlations"],
)
def test_profiles_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base).collect(), duck_rows(base, sql), tol=1e-6)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_columns(spark, request, folder):
    base = request.getfixturevalue(folder)
    df = _pandas(base, "supply_transactions")
    got = {r.column_name: r for r in profiling.profile_columns_job(spark, base).collect()}
    assert list(got) == list(df.columns)
    for c in df.columns:
        r, s = got[c], df[c]
        assert r.filled == s.notna().sum() and r.missing == s.isna().sum()
        assert r.filled + r.missing == len(df)
        assert r.distinct == s.dropna().nunique()
        if c in ("Quantity", "Unit_Price", "Shipping_Cost"):
            v = s.dropna().astype(float)
            assert r.zeros == (v == 0).sum()
            assert np.isclose(r.mean, v.mean()) and np.isclose(r.std, v.std(ddof=1))
            assert r.min_value == v.min() and r.max_value == v.max()
        elif c in ("Transaction_ID", "Region", "Product_Category"):
            lengths = s.dropna().str.len()
            assert r.min_length == lengths.min() and r.max_length == lengths.max()
            assert r.zeros is None and r.mean is None
    assert got["Order_Date"].data_type == "date"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_distributions(spark, request, folder):
    base = request.getfixturevalue(folder)
    df = _pandas(base, "supply_transactions")
    rows = profiling.profile_distributions_job(spark, base).collect()
    for c in ("Transaction_ID", "Region", "Product_Category"):
        counts = df[c].dropna().value_counts()
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        got = sorted((r.rank, r.value, r["count"]) for r in rows if r.column_name == c)
        assert got == [(i + 1, v, n) for i, (v, n) in enumerate(ranked)]
    for c in ("Quantity", "Unit_Price", "Shipping_Cost"):
        v = df[c].dropna().astype(float)
        got = sorted((r.rank, r.lower, r.upper, r["count"]) for r in rows if r.column_name == c)
        assert [g[0] for g in got] == list(range(1, 11))
        assert sum(g[3] for g in got) == len(v)
        for rank, lo, hi, n in got:
            inside = (v >= lo) & ((v < hi) if rank < 10 else (v <= hi))
            assert inside.sum() == n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_overview_counts_repeated_rows_and_missing_values(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r.table_name: r for r in profiling.profile_overview_job(spark, base).collect()}
    assert set(got) == set(profiling.RAW_TABLES)
    for name, row in got.items():
        df = _pandas(base, name)
        assert (row.row_count, row.repeated_rows) == (len(df), df.duplicated().sum())
        assert (row.incomplete_rows, row.missing_values) == (df.isna().any(axis=1).sum(), df.isna().sum().sum())
        assert row.missing_share == pytest.approx(df.isna().to_numpy().mean())


def test_overview_of_an_empty_table(spark):
    row = profiling.table_overview(spark.createDataFrame([], "a int, b string"), "none").first()
    assert tuple(row) == ("none", 0, 0, 0, 0, None)
