"""Made-up skewed inputs: one key holds a third of the rows."""

import random

import pandas as pd
from pyspark.sql import functions as F

from quarry.operators import ordered as o
from quarry.operators.quantiles import exact_quantiles, mode_value
from quarry.plans.cleaning import first_per_key


def _skewed(spark, n=3000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if i % 3 == 0 else f"K{rng.randrange(200)}"
        rows.append((i, key, rng.choice([1, 2, 2, 3, 5, 8]), rng.random()))
    pdf = pd.DataFrame(rows, columns=["id", "key", "score", "amount"])
    return spark.createDataFrame(pdf), pdf


def test_first_row_per_hot_key(spark):
    df, pdf = _skewed(spark)
    got = first_per_key(df, ["key"], order_by=["id"]).toPandas().sort_values("key")
    expected = pdf.sort_values("id").drop_duplicates("key").sort_values("key")
    assert got["id"].tolist() == expected["id"].tolist()


def test_rank_and_running_total_with_hot_values(spark):
    df, pdf = _skewed(spark)
    ranked = o.global_rank(df, [o.asc("score")], "rk", ranges=5)
    totals = o.global_running_total(ranked, [o.asc("key")], "amount", "run", ranges=11)
    got = totals.toPandas().set_index("id")
    expected_rank = pdf["score"].rank(method="min").astype(int)
    assert (got.loc[pdf["id"], "rk"].to_numpy() == expected_rank.to_numpy()).all()
    per_key = pdf.groupby("key")["amount"].sum().sort_index().cumsum()
    assert ((got["run"] - got["key"].map(per_key)).abs() < 1e-9).all()


def test_quantiles_and_mode_with_a_dominant_value(spark):
    df, pdf = _skewed(spark)
    heavy = df.withColumn("score", F.when(F.col("key") == "HOT", F.lit(2)).otherwise(F.col("score")))
    values = heavy.toPandas()["score"]
    q = exact_quantiles(heavy, ["score"], [0.1, 0.5, 0.9], gathered=7)["score"]
    assert q == [float(values.quantile(p)) for p in (0.1, 0.5, 0.9)]
    assert mode_value(heavy, "score") == 2
