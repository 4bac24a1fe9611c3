import math
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions.names import clean_names, snake_case, unique_names
from quarry.operators.quantiles import exact_quantiles
from quarry.plans import cleaning

NUMBER = re.compile(r"^[+-]?\d+(\.\d+)?$")


def _pandas(base, table):
    return pd.read_parquet(os.path.join(base, f"{table}.parquet"))


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("CustomerID", "customer_id"),
        ("Transaction_ID", "transaction_id"),
        ("Sub-Category", "sub_category"),
        ("Cast (1) ", "cast_1"),
        ("lifeExp", "life_exp"),
        ("row_id", "row_id"),
        ("AccountOpenedAt", "account_opened_at"),
        ("Budget ", "budget"),
        ("Ünïcode Name", "ünïcode_name"),
    ],
)
def test_snake_case(raw, clean):
    assert snake_case(raw) == clean


def test_unique_names():
    assert unique_names(["a", "a", "", "a_2", "a"]) == ["a", "a_2", "column_3", "a_2_2", "a_3"]
    assert clean_names(["Row ID", "row_id", "?"]) == ["row_id", "row_id_2", "column_3"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_remove_duplicates_keeps_first_stored_row(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = _pandas(base, "bank_accounts_raw").drop_duplicates("CustomerID", keep="first")
    got = cleaning.remove_duplicates_job(spark, base).toPandas()
    assert len(got) == len(expected)
    key = "CustomerID"
    merged = expected.merge(got, on=key, suffixes=("_e", "_g"))
    assert len(merged) == len(expected)
    for c in expected.columns:
        if c != key:
            e, g = merged[c + "_e"], merged[c + "_g"]
            assert ((e == g) | (e.isna() & g.isna())).all(), c


def _pandas_infer(df):
    """Straightforward pandas version of the type rules, for comparison."""
    df = df.copy()
    df.columns = clean_names(df.columns)
    out = {}
    n = len(df)
    for c in df.columns:
        s = df[c].map(lambda v: v.strip() if isinstance(v, str) else v)
        words = c.split("_")
        if any(w in ("date", "time", "timestamp", "created", "at") for w in words):
            parsed = pd.Series(pd.NaT, index=s.index)
            for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%m/%d/%Y"):
                p = pd.to_datetime(s, format=fmt, errors="coerce")
                parsed = parsed.fillna(p)
            if (parsed.isna() & s.notna()).sum() == 0:
                out[c] = parsed
                continue
        ok = s.map(lambda v: isinstance(v, str) and bool(NUMBER.match(v)))
        if ok.sum() > 0.8 * n:
            nums = pd.to_numeric(s.where(ok), errors="coerce")
            out[c] = nums
        else:
            out[c] = s
    return pd.DataFrame(out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_infer_column_types(spark, request, folder):
    base = request.getfixturevalue(folder)
    got_df = cleaning.infer_column_types_job(spark, base)
    types = dict(got_df.dtypes)
    assert types == {
        "customer_id": "string",
        "age": "bigint",
        "balance": "double",
        "credit_score": "bigint",
        "employment_status": "string",
        "city": "string",
        "account_opened_at": "timestamp_ntz",
    }
    expected = _pandas_infer(_pandas(base, "bank_accounts_raw"))
    got = got_df.toPandas()
    assert len(got) == len(expected)
    for c in expected.columns:
        e = expected[c].sort_values(na_position="last").reset_index(drop=True)
        g = got[c].sort_values(na_position="last").reset_index(drop=True)
        both_na = e.isna() & g.isna()
        if c in ("age", "balance", "credit_score"):
            assert (both_na | np.isclose(e.astype(float), g.astype(float))).all(), c
        else:
            assert (both_na | (e == g)).all(), c


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_handle_missing_values(spark, request, folder):
    base = request.getfixturevalue(folder)
    typed = cleaning.infer_column_types_job(spark, base).toPandas()
    got = cleaning.handle_missing_values_job(spark, base).toPandas()
    assert len(got) == len(typed)
    assert got["age"].isna().sum() == 0 and got["city"].isna().sum() == 0
    filled_age = got.loc[typed["age"].isna(), "age"].unique()
    assert len(filled_age) <= 1
    if len(filled_age):
        assert math.isclose(filled_age[0], typed["age"].dropna().median())
    filled_balance = got.loc[typed["balance"].isna(), "balance"].unique()
    if len(filled_balance):
        assert math.isclose(filled_balance[0], typed["balance"].dropna().mean())
    counts = typed["employment_status"].value_counts()
    mode = sorted(counts[counts == counts.max()].index)[0]
    assert set(got.loc[typed["employment_status"].isna(), "employment_status"]) <= {mode}
    assert set(got.loc[typed["credit_score"].isna(), "credit_score"]) <= {600}
    assert set(got.loc[typed["city"].isna(), "city"]) <= {"Unknown"}


def _pandas_outliers(df, columns, factor=1.5):
    cur = df
    for c in columns:
        vals = cur[c].dropna().astype(float)
        if len(vals) == 0:
            return cur.iloc[0:0]
        q1, q3 = np.percentile(vals, [25, 75])
        iqr = q3 - q1
        v = cur[c].astype(float)
        cur = cur[(v >= q1 - factor * iqr) & (v <= q3 + factor * iqr)]
    return cur


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_remove_outliers_iqr(spark, request, folder):
    base = request.getfixturevalue(folder)
    raw = _pandas(base, "country_indicators")
    expected = _pandas_outliers(raw, ["year", "pop", "lifeExp", "gdpPercap"])
    got = cleaning.remove_outliers_iqr_job(spark, base).toPandas()
    key = ["country", "year", "pop"]
    assert sorted(map(tuple, got[key].values.tolist())) == sorted(
        map(tuple, expected[key].values.tolist())
    )


@pytest.mark.parametrize("gathered", [20_000, 1])
def test_exact_quantiles_match_numpy(spark, gathered):
    # Made-up values with heavy repeats and nulls.
    values = [1, 2, 2, 2, 3, 10, None, 7, 7, 7, 7, 7, 100, -5, 0, 0, 2.5]
    rows = [(None if v is None else float(v), float((v or 0) * 2)) for v in values]
    df = spark.createDataFrame(rows, "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0, 0.1, 0.25, 0.5, 0.75, 0.9, 1], gathered)
    for c in ("a", "b"):
        col = [r[c] for r in df.collect() if r[c] is not None]
        expected = np.percentile(col, [0, 10, 25, 50, 75, 90, 100])
        assert np.allclose(got[c], expected)


@pytest.mark.parametrize("gathered", [20_000, 10])
def test_exact_quantiles_of_many_values(spark, gathered):
    """Narrowing round after round gives the same values; one value makes up a third of column b."""
    draw = np.random.default_rng(4)
    frame = pd.DataFrame({"a": draw.normal(size=60_000), "b": draw.uniform(0, 14, 60_000)})
    frame.loc[::3, "b"] = 7.0
    fractions = [0, 0.001, 0.3, 0.5, 0.9995, 1]
    got = exact_quantiles(spark.createDataFrame(frame), ["a", "b"], fractions, gathered)
    assert got == {c: [float(frame[c].quantile(p)) for p in fractions] for c in frame}


def test_clean_bank_accounts_against_pandas(spark, sf001):
    audit = cleaning.CleaningAudit()
    got = cleaning.clean_bank_accounts(spark, sf001, audit).toPandas()
    raw = _pandas(sf001, "bank_accounts_raw")
    typed = _pandas_infer(raw)
    deduped = typed.drop_duplicates("customer_id", keep="first")
    filled = deduped.copy()
    filled["age"] = filled["age"].astype(float).fillna(filled["age"].dropna().median())
    filled["balance"] = filled["balance"].astype(float).fillna(filled["balance"].dropna().mean())
    counts = filled["employment_status"].value_counts()
    filled["employment_status"] = filled["employment_status"].fillna(
        sorted(counts[counts == counts.max()].index)[0]
    )
    filled["credit_score"] = filled["credit_score"].fillna(600)
    filled["city"] = filled["city"].fillna("Unknown")
    expected = _pandas_outliers(filled, ["age", "balance", "credit_score"])
    assert sorted(got["customer_id"]) == sorted(expected["customer_id"])
    steps = [s[0] for s in audit.steps]
    assert steps == ["read", "remove_duplicates", "handle_missing_values", "remove_outliers_iqr"]
    assert audit.steps[-1][1] == len(got)


def test_removed_duplicates_are_reported(spark, sf001, caplog):
    caplog.set_level("INFO", logger="quarry.plans.cleaning")
    kept = cleaning.remove_duplicates_job(spark, sf001).count()
    removed = cleaning.read_table(spark, sf001, "bank_accounts_raw").count() - kept
    assert removed > 0 and f"remove_duplicates: {kept} rows, 7 columns, {removed} rows removed" in caplog.text
