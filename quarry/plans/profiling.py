"""Profiling: summary statistics, missing counts, distributions and correlations.

Every profile is a table (one row per column, per pair or per bin), computed
with a few wide aggregates over all columns at once rather than a loop of
per-column passes.  Exact quartiles use the distributed order statistics of
``quarry.operators.quantiles``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType
from pyspark.sql.window import Window

from quarry.operators.quantiles import exact_quantiles
from quarry.plans.cleaning import clean_bank_accounts, clean_column_names
from quarry.sources.tables import read_table

INDICATOR_COLUMNS = ("year", "pop", "lifeExp", "gdpPercap")


def _numeric(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _text(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _c(name: str):
    return F.col(f"`{name}`")


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    columns = list(columns or _numeric(df))
    aggs = []
    for i, c in enumerate(columns):
        v = _c(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    stats = df.agg(*aggs).first()
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = []
    for i, c in enumerate(columns):
        q = quartiles[c]
        std = stats[f"std{i}"]
        rows.append(
            (
                c,
                int(stats[f"n{i}"]),
                stats[f"mean{i}"],
                None if std is None or (isinstance(std, float) and math.isnan(std)) else std,
                stats[f"min{i}"],
                q[0],
                q[1],
                q[2],
                stats[f"max{i}"],
            )
        )
    return df.sparkSession.createDataFrame(
        rows,
        "column_name string, count bigint, mean double, std double, min double, "
        "q25 double, q50 double, q75 double, max double",
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per column with the number of NULL values (tokens like '?' are values)."""
    counts = df.agg(*[F.count_if(_c(c).isNull()).alias(f"m{i}") for i, c in enumerate(df.columns)])
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return counts.select(pairs.alias("p")).select("p.column_name", F.col("p.missing").cast("bigint").alias("missing"))


RAW_TABLES = ("bank_accounts_raw", "movie_catalog", "supply_transactions", "country_indicators", "store_staging_rows")


def table_overview(df: DataFrame, name: str) -> DataFrame:
    """One row: rows, rows that repeat an earlier one in every column, and missing values.

    Repeated rows are found by grouping equal rows, which are summed before
    they are exchanged; nulls are equal to each other.
    """
    alike = df.groupBy(*(_c(c) for c in df.columns)).agg(F.count("*").alias("__copies"))
    nulls = reduce(lambda a, b: a + b, (_c(c).isNull().cast("int") for c in df.columns))
    sums = alike.select("__copies", nulls.alias("__nulls")).agg(
        F.sum("__copies").alias("row_count"),
        F.sum(F.col("__copies") - 1).alias("repeated_rows"),
        F.sum(F.when(F.col("__nulls") > 0, F.col("__copies"))).alias("incomplete_rows"),
        F.sum(F.col("__copies") * F.col("__nulls")).alias("missing_values"),
    )
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in sums.columns}
    share = F.try_divide(F.col("missing_values"), F.col("row_count") * len(df.columns))
    return sums.select(F.lit(name).alias("table_name"), *counts.values()).withColumn("missing_share", share)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, filled, missing, distinct; numeric range and moments; text lengths."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = _c(f.name)
        aggs += [F.count(c).alias(f"filled{i}"), F.countDistinct(c).alias(f"distinct{i}")]
        if isinstance(f.dataType, NumericType):
            v = c.cast("double")
            aggs += [
                F.count_if(v == 0).alias(f"zeros{i}"),
                F.min(v).alias(f"min{i}"),
                F.max(v).alias(f"max{i}"),
                F.avg(v).alias(f"mean{i}"),
                F.stddev_samp(v).alias(f"std{i}"),
            ]
        elif isinstance(f.dataType, StringType):
            aggs += [
                F.min(F.char_length(c)).alias(f"minlen{i}"),
                F.max(F.char_length(c)).alias(f"maxlen{i}"),
            ]
    s = df.agg(*aggs).first()
    rows = []
    for i, f in enumerate(fields):
        numeric = isinstance(f.dataType, NumericType)
        text = isinstance(f.dataType, StringType)
        std = s[f"std{i}"] if numeric else None
        if isinstance(std, float) and math.isnan(std):
            std = None
        rows.append(
            (
                f.name,
                f.dataType.simpleString(),
                int(s[f"filled{i}"]),
                int(s["__rows"] - s[f"filled{i}"]),
                int(s[f"distinct{i}"]),
                int(s[f"zeros{i}"]) if numeric else None,
                s[f"min{i}"] if numeric else None,
                s[f"max{i}"] if numeric else None,
                s[f"mean{i}"] if numeric else None,
                std,
                s[f"minlen{i}"] if text else None,
                s[f"maxlen{i}"] if text else None,
            )
        )
    return df.sparkSession.createDataFrame(
        rows,
        "column_name string, data_type string, filled bigint, missing bigint, distinct bigint, "
        "zeros bigint, min_value double, max_value double, mean double, std double, "
        "min_length int, max_length int",
    )


def profile_distributions(df: DataFrame, top: int = 10, bins: int = 10) -> DataFrame:
    """Frequent values of text columns and equal-width histograms of numeric columns.

    Top values: per-value counts of all text columns at once, ranked with a
    window whose rank limit Spark applies inside each task before the shuffle.
    Histograms: bin edges come from one min/max aggregate and are compared as
    literals, so a value's bin always agrees with the reported edges.
    """
    spark = df.sparkSession
    text = _text(df)
    numeric = _numeric(df)
    parts = []
    if text:
        pairs = F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), _c(c).alias("value")) for c in text]
            )
        )
        counts = (
            df.select(pairs.alias("p"))
            .select("p.*")
            .filter(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("count"))
        )
        w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
        tops = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
        parts.append(
            tops.select(
                "column_name",
                F.lit("top").alias("kind"),
                F.col("rank").cast("int"),
                "value",
                F.lit(None).cast("double").alias("lower"),
                F.lit(None).cast("double").alias("upper"),
                F.col("count").cast("bigint"),
            )
        )
    if numeric:
        ranges = df.agg(
            *[F.min(_c(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(numeric)],
            *[F.max(_c(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(numeric)],
        ).first()
        edges_rows, bin_cols = [], []
        for i, c in enumerate(numeric):
            lo, hi = ranges[f"lo{i}"], ranges[f"hi{i}"]
            if lo is None:
                continue
            v = _c(c).cast("double")
            if hi == lo:
                edges_rows += [(c, b, lo, hi) for b in range(1, bins + 1)]
                bin_expr = F.when(v.isNotNull(), F.lit(1))
            else:
                width = (hi - lo) / bins
                lowers = [lo + (b - 1) * width for b in range(1, bins + 1)]
                uppers = lowers[1:] + [hi]
                edges_rows += [(c, b + 1, lowers[b], uppers[b]) for b in range(bins)]
                bin_expr = F.when(
                    v.isNotNull(),
                    F.lit(1) + sum(F.when(v >= F.lit(x), 1).otherwise(0) for x in lowers[1:]),
                )
            bin_cols.append(F.struct(F.lit(c).alias("column_name"), bin_expr.alias("bin")))
        if bin_cols:
            hist = (
                df.select(F.explode(F.array(*bin_cols)).alias("b"))
                .select("b.*")
                .filter(F.col("bin").isNotNull())
                .groupBy("column_name", "bin")
                .agg(F.count(F.lit(1)).alias("count"))
            )
            edges = spark.createDataFrame(
                edges_rows, "column_name string, bin int, lower double, upper double"
            )
            parts.append(
                edges.join(F.broadcast(hist), ["column_name", "bin"], "left").select(
                    "column_name",
                    F.lit("bin").alias("kind"),
                    F.col("bin").alias("rank"),
                    F.lit(None).cast("string").alias("value"),
                    "lower",
                    "upper",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                )
            )
    if not parts:
        return spark.createDataFrame(
            [], "column_name string, kind string, rank int, value string, lower double, "
            "upper double, count bigint"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_correlations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every pair of numeric columns, over rows where both are set.

    ``covar_samp / (stddev_samp * stddev_samp)`` per pair, all pairs in one
    aggregate; NULL with fewer than two rows or a constant column.
    """
    columns = list(columns or _numeric(df))
    aggs = []
    pairs = list(combinations(columns, 2))
    for i, (a, b) in enumerate(pairs):
        both = _c(a).isNotNull() & _c(b).isNotNull()
        va = F.when(both, _c(a).cast("double"))
        vb = F.when(both, _c(b).cast("double"))
        aggs += [
            F.count_if(both).alias(f"n{i}"),
            F.covar_samp(va, vb).alias(f"cov{i}"),
            F.stddev_samp(va).alias(f"sa{i}"),
            F.stddev_samp(vb).alias(f"sb{i}"),
        ]
    s = df.agg(*aggs).first()
    rows = []
    for i, (a, b) in enumerate(pairs):
        n, cov, sa, sb = s[f"n{i}"], s[f"cov{i}"], s[f"sa{i}"], s[f"sb{i}"]
        corr = None
        if n >= 2 and sa and sb and not math.isnan(sa) and not math.isnan(sb):
            corr = max(-1.0, min(1.0, cov / (sa * sb)))
        rows.append((a, b, int(n), corr))
    return df.sparkSession.createDataFrame(
        rows, "column_a string, column_b string, pairs bigint, correlation double"
    )


def profile_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows, missing and distinct counts per column on both sides, by column name.

    A column found on one side only has NULLs for the other.
    """

    def side(df: DataFrame) -> dict[str, tuple[int, int, int]]:
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(df.columns):
            aggs += [
                F.count_if(_c(c).isNull()).alias(f"m{i}"),
                F.countDistinct(_c(c)).alias(f"d{i}"),
            ]
        s = df.agg(*aggs).first()
        return {c: (s["__rows"], s[f"m{i}"], s[f"d{i}"]) for i, c in enumerate(df.columns)}

    b, a = side(before), side(after)
    names = list(before.columns) + [c for c in after.columns if c not in b]
    rows = []
    for c in names:
        rb = b.get(c, (None, None, None))
        ra = a.get(c, (None, None, None))
        rows.append((c, rb[0], ra[0], rb[1], ra[1], rb[2], ra[2]))
    return before.sparkSession.createDataFrame(
        rows,
        "column_name string, rows_before bigint, rows_after bigint, missing_before bigint, "
        "missing_after bigint, distinct_before bigint, distinct_after bigint",
    )


# ---------------------------------------------------------------- jobs


def describe_numeric_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe_numeric(read_table(spark, base_dir, "country_indicators"), INDICATOR_COLUMNS)


def profile_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, repeated rows and missing values of every raw file, before it is cleaned."""
    return reduce(DataFrame.unionByName, [table_overview(read_table(spark, base_dir, t), t) for t in RAW_TABLES])


def missing_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_counts(read_table(spark, base_dir, "bank_accounts_raw"))


def profile_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_columns(read_table(spark, base_dir, "supply_transactions"))


def profile_distributions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_distributions(read_table(spark, base_dir, "supply_transactions"))


def profile_correlations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_correlations(read_table(spark, base_dir, "country_indicators"), INDICATOR_COLUMNS)


def profile_before_after_cleaning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, missing and distinct counts of the raw bank file against its cleaned form."""
    before = clean_column_names(read_table(spark, base_dir, "bank_accounts_raw"))
    after = clean_bank_accounts(spark, base_dir)
    return profile_before_after(before, after)


MISSING_COUNTS_SQL = """
SELECT 'CustomerID' AS column_name, CAST(COUNT(*) - COUNT(CustomerID) AS BIGINT) AS missing FROM bank_accounts_raw
UNION ALL SELECT 'Age', COUNT(*) - COUNT(Age) FROM bank_accounts_raw
UNION ALL SELECT 'Balance', COUNT(*) - COUNT(Balance) FROM bank_accounts_raw
UNION ALL SELECT 'CreditScore', COUNT(*) - COUNT(CreditScore) FROM bank_accounts_raw
UNION ALL SELECT 'EmploymentStatus', COUNT(*) - COUNT(EmploymentStatus) FROM bank_accounts_raw
UNION ALL SELECT 'City', COUNT(*) - COUNT(City) FROM bank_accounts_raw
UNION ALL SELECT 'AccountOpenedAt', COUNT(*) - COUNT(AccountOpenedAt) FROM bank_accounts_raw
"""

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS count,
       AVG(CAST({c} AS DOUBLE)) AS mean, STDDEV_SAMP(CAST({c} AS DOUBLE)) AS std,
       MIN(CAST({c} AS DOUBLE)) AS min,
       QUANTILE_CONT(CAST({c} AS DOUBLE), 0.25) AS q25,
       QUANTILE_CONT(CAST({c} AS DOUBLE), 0.5) AS q50,
       QUANTILE_CONT(CAST({c} AS DOUBLE), 0.75) AS q75,
       MAX(CAST({c} AS DOUBLE)) AS max
FROM country_indicators"""
    for c in INDICATOR_COLUMNS
)

PROFILE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       CAST(COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS pairs,
       CORR(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS correlation
FROM country_indicators"""
    for a, b in combinations(INDICATOR_COLUMNS, 2)
)
