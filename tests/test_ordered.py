"""Distributed whole-table windows equal Spark's single-partition windows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators import ordered as o

# Made-up rows: few distinct values so that ties and a dominant key are common.
ROWS = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=200),
        st.one_of(st.none(), st.sampled_from([1, 2, 3, 5, 8, 13])),
    ),
    min_size=1,
    max_size=120,
)


def _frame(spark, rows):
    data = [(i, k, None if v is None else float(v)) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, k long, v double")


def _collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


SETTINGS = settings(
    max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


@SETTINGS
@given(rows=ROWS, ranges=st.sampled_from([1, 3, 17, 120]))
def test_row_number_rank_and_tiles(spark, rows, ranges):
    df = _frame(spark, rows)
    opts = {"ranges": ranges}
    total = [o.desc("v"), o.asc("k"), o.asc("id")]
    w_total = Window.orderBy(F.col("v").desc_nulls_last(), "k", "id")
    w_key = Window.orderBy(F.col("v").desc_nulls_last())
    expected = df.select(
        "id",
        F.row_number().over(w_total).alias("rn"),
        F.rank().over(w_key).alias("rk"),
        F.dense_rank().over(w_key).alias("drk"),
        F.ntile(4).over(w_total).alias("tile"),
    )
    got = o.global_row_number(df, total, "rn", **opts)
    got = o.global_rank(got, [o.desc("v")], "rk", **opts)
    got = o.global_rank(got, [o.desc("v")], "drk", dense=True, **opts)
    got = o.global_ntile(got, total, 4, "tile", **opts)
    cols = ["id", "rn", "rk", "drk", "tile"]
    assert _collect(got, cols) == _collect(expected, cols)


@SETTINGS
@given(rows=ROWS, ranges=st.sampled_from([1, 3, 25, 120]))
def test_lag_moving_average_and_running_total(spark, rows, ranges):
    df = _frame(spark, rows)
    opts = {"ranges": ranges}
    order = [o.asc("k"), o.asc("id")]
    w = Window.orderBy("k", "id")
    expected = df.select(
        "id",
        F.lag("v", 1).over(w).alias("lag1"),
        F.lag("v", 2).over(w).alias("lag2"),
        F.avg("v").over(w.rowsBetween(-2, 0)).alias("avg3"),
        F.sum("v").over(Window.orderBy("k")).alias("run"),
    )
    got = o.global_lag(df, order, "v", "lag1", **opts)
    got = o.global_lag(got, order, "v", "lag2", offset=2, **opts)
    got = o.global_moving_average(got, order, "v", "avg3", rows=3, **opts)
    got = o.global_running_total(got, [o.asc("k")], "v", "run", **opts)

    def rounded(df):
        return sorted(
            tuple(None if r[c] is None else round(float(r[c]), 9) for c in ("id", "lag1", "lag2", "avg3", "run"))
            for r in df.collect()
        )

    assert rounded(got) == rounded(expected)


def test_prefix_max(spark):
    # Made-up values for a running maximum with gaps.
    data = [(i, None if i % 7 == 0 else (i * 37) % 50) for i in range(200)]
    df = spark.createDataFrame(data, "id long, x long")
    got = o.with_prefix_sums(df, [o.asc("id")], {"m": F.col("x")}, how="max", ranges=23)
    latest, expected = None, {}
    for i, x in data:
        expected[i] = latest
        if x is not None:
            latest = x if latest is None else max(latest, x)
    assert {r.id: r.m for r in got.collect()} == expected


def test_count_before_matches_positions(spark):
    # Made-up rows with repeating keys.
    data = [(i, i % 5, float(i % 3)) for i in range(50)]
    df = spark.createDataFrame(data, "id long, k long, v double")
    order = [o.desc("v"), o.asc("k"), o.asc("id")]
    targets = [r.asDict() for r in df.orderBy(F.col("v").desc(), "k", "id").limit(6).collect()]
    n, (before, ascending) = o.count_before(df, [order, [o.asc("id")]], targets)
    assert n == 50 and before == list(range(6))
    assert ascending == [t["id"] for t in targets]
    assert [o.ntile_of(p, 10, 3) for p in range(10)] == [1, 1, 1, 1, 2, 2, 2, 3, 3, 3]
