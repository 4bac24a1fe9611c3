"""Table cleaning: names, types, duplicates, missing values and outliers.

Each step is a DataFrame-to-DataFrame function, so a cleaning chain is an
ordinary ``DataFrame.transform`` chain.  Steps whose output *schema* depends
on the data (type inference, dropping sparse columns) run one aggregate pass
over all columns at once and then build a single ``select``.  Statistics
(means, exact medians, modes, quartiles) are computed distributed; only the
resulting numbers reach the Spark driver.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from quarry.functions.dates import parse_timestamp
from quarry.functions.names import clean_names, snake_case
from quarry.functions.text import PLAIN_NUMBER, strip_whitespace
from quarry.operators.quantiles import exact_quantiles, mode_value
from quarry.session import materialize
from quarry.sources.tables import STORED_FILE, STORED_INDEX, read_table, with_stored_order

logger = logging.getLogger(__name__)

# Name words that mark a column as a date or time.
DATE_WORDS = ("date", "time", "timestamp", "created", "at")

# Fill rules of the bank accounts file: a statistic name or a literal value.
BANK_RULES: dict[str, object] = {
    "age": "median",
    "balance": "mean",
    "employment_status": "mode",
    "credit_score": 600,
    "city": "Unknown",
}

_HIDDEN = (STORED_FILE, STORED_INDEX)


def _visible(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in _HIDDEN]


# ---------------------------------------------------------------- names


def clean_column_names(df: DataFrame) -> DataFrame:
    """Snake-case column names, made unique (stored-order helpers keep their names)."""
    visible = _visible(df)
    mapping = dict(zip(visible, clean_names(visible)))
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def simple_column_names(df: DataFrame) -> DataFrame:
    """Trim, lowercase and turn each space into '_' (other punctuation stays)."""
    from quarry.functions.names import simple_name

    return df.toDF(*[simple_name(c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by an explicit map; names that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


# ---------------------------------------------------------------- types


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing white space (Unicode, tabs too) from text columns."""
    return df.select(
        *[
            strip_whitespace(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, StringType) and f.name not in _HIDDEN
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def is_date_name(name: str, words: Sequence[str] = DATE_WORDS) -> bool:
    """True when one of ``words`` is a whole '_'-separated word of the name."""
    return any(part in words for part in name.lower().split("_"))


def infer_types(df: DataFrame, min_ratio: float = 0.8) -> DataFrame:
    """Trim text, then turn text columns into timestamps or numbers where allowed.

    * A column with a date word in its name becomes ``timestamp_ntz`` when every
      non-null value parses (see ``quarry.functions.dates``); otherwise it is
      tried as a number like any other column.
    * A column becomes numeric when strictly more than ``min_ratio`` of *all*
      rows (nulls counted) hold a plain decimal number: ``bigint`` if every
      parsed value is whole, else ``double``; other values become NULL.

    One aggregate pass decides all columns; one ``select`` applies the result.
    """
    trimmed = trim_strings(df)
    text_cols = [
        f.name
        for f in trimmed.schema.fields
        if isinstance(f.dataType, StringType) and f.name not in _HIDDEN
    ]
    checks: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(text_cols):
        col = F.col(f"`{c}`")
        number = col.rlike(PLAIN_NUMBER)
        checks.append(F.count_if(number).alias(f"num{i}"))
        checks.append(
            F.count_if(number & (col.try_cast("double") % 1 != 0)).alias(f"frac{i}")
        )
        checks.append(F.count_if(col.rlike(r"^[+-]?\d{19,}")).alias(f"big{i}"))
        if is_date_name(c):
            checks.append(
                F.count_if(col.isNotNull() & parse_timestamp(col).isNull()).alias(f"baddate{i}")
            )
    stats = trimmed.agg(*checks).first()
    rows = stats["__rows"]
    out = []
    for f in trimmed.schema.fields:
        name = f.name
        col = F.col(f"`{name}`")
        if name not in text_cols:
            out.append(col)
            continue
        i = text_cols.index(name)
        if is_date_name(name) and stats[f"baddate{i}"] == 0:
            out.append(parse_timestamp(col).alias(name))
        elif rows > 0 and stats[f"num{i}"] > min_ratio * rows:
            number = F.when(col.rlike(PLAIN_NUMBER), col)
            if stats[f"frac{i}"] == 0 and stats[f"big{i}"] == 0:
                out.append(number.try_cast("decimal(38,10)").try_cast("bigint").alias(name))
            else:
                out.append(number.try_cast("double").alias(name))
        else:
            out.append(col)
    return trimmed.select(*out)


def parse_dates(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse text columns as dates with the first matching format.

    Lenient: unparseable text becomes NULL.  Strict: one aggregate pass counts
    the failures and raises ``ValueError`` naming the columns that have any.
    """
    from quarry.functions.dates import parse_timestamp

    parsed = {c: F.to_date(parse_timestamp(F.col(f"`{c}`"), formats)) for c in columns}
    if strict:
        row = df.agg(
            *[
                F.count_if(F.col(f"`{c}`").isNotNull() & parsed[c].isNull()).alias(c)
                for c in columns
            ]
        ).first()
        bad = {c: row[c] for c in columns if row[c]}
        if bad:
            raise ValueError(f"unparseable dates: {bad}")
    return df.withColumns(parsed)


# ---------------------------------------------------------------- duplicates


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (STORED_FILE, STORED_INDEX)
) -> DataFrame:
    """The first row of every key in ``order_by`` order; NULL keys match each other.

    Written as ``min_by`` in a grouped aggregate, which Spark combines map-side:
    a key holding a third of all rows is reduced inside each task before the
    shuffle, instead of being sorted in one task as a ranking window would.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        F.min_by(
            F.struct(*[F.col(f"`{c}`") for c in others]),
            F.struct(*[F.col(f"`{c}`") for c in order_by]),
        ).alias("__first")
    )
    return picked.select(*keys, *[F.col("__first").getField(c).alias(c) for c in others]).select(
        *df.columns
    )


def remove_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop repeated rows: whole-row copies, or later rows of a key in stored order.

    With ``subset`` the stored-order columns of ``with_stored_order`` must be
    present; the first stored row of each key is kept.
    """
    if not subset:
        return df.dropDuplicates(_visible(df))
    return first_per_key(df, list(subset))


# ---------------------------------------------------------------- missing values


def drop_sparse_columns(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Drop columns whose share of NULLs over all rows is strictly above ``threshold``."""
    cols = _visible(df)
    if not cols:
        return df
    stats = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    ).first()
    rows = stats["__rows"]
    sparse = [c for i, c in enumerate(cols) if rows and stats[f"n{i}"] / rows > threshold]
    return df.drop(*sparse)


@dataclass
class FillPlan:
    """What ``handle_missing_values`` decided, for auditing."""

    dropped: list[str] = field(default_factory=list)
    fills: dict[str, object] = field(default_factory=dict)


def handle_missing_values(
    df: DataFrame,
    column_strategies: Mapping[str, object] | None = None,
    default_num_strategy: str = "median",
    default_cat_strategy: object = "N/A",
    drop_threshold: float = 0.5,
    plan: FillPlan | None = None,
) -> DataFrame:
    """Drop mostly-empty columns, then fill NULLs column by column.

    A rule is 'mean', 'median' or 'mode', or a literal value.  Columns without
    a rule use ``default_num_strategy`` (numeric; only 'mean' or 'median'
    fill) or ``default_cat_strategy`` (text only).  Timestamps and other types
    without a rule stay as they are.  Mean and median fills make the column
    double.  Statistics use the non-null values after earlier steps.
    """
    rules = dict(column_strategies or {})
    before = _visible(df)
    kept_df = drop_sparse_columns(df, drop_threshold)
    plan = plan if plan is not None else FillPlan()
    plan.dropped = [c for c in before if c not in kept_df.columns]
    schema = {f.name: f.dataType for f in kept_df.schema.fields}
    chosen: dict[str, object] = {}
    for c in _visible(kept_df):
        dtype = schema[c]
        if c in rules:
            chosen[c] = rules[c]
        elif isinstance(dtype, NumericType):
            if default_num_strategy in ("mean", "median"):
                chosen[c] = default_num_strategy
        elif isinstance(dtype, StringType):
            chosen[c] = default_cat_strategy
    means = [c for c, r in chosen.items() if r == "mean"]
    medians = [c for c, r in chosen.items() if r == "median"]
    values: dict[str, object] = {}
    if means:
        row = kept_df.agg(*[F.avg(F.col(f"`{c}`").cast("double")).alias(c) for c in means]).first()
        values.update({c: row[c] for c in means})
    if medians:
        q = exact_quantiles(kept_df, medians, [0.5])
        values.update({c: q[c][0] for c in medians})
    for c, r in chosen.items():
        if r == "mode":
            values[c] = mode_value(kept_df, c)
        elif r not in ("mean", "median"):
            if isinstance(schema[c], NumericType) and isinstance(r, str):
                raise ValueError(f"text fill value {r!r} for numeric column {c}")
            values[c] = r
    plan.fills = values
    out = []
    for f in kept_df.schema.fields:
        c = f.name
        col = F.col(f"`{c}`")
        if c not in chosen:
            out.append(col)
        elif chosen[c] in ("mean", "median"):
            fill = values.get(c)
            d = col.cast("double")
            out.append((F.coalesce(d, F.lit(fill)) if fill is not None else d).alias(c))
        elif values.get(c) is None:
            out.append(col)
        else:
            out.append(F.coalesce(col, F.lit(values[c]).cast(f.dataType)).alias(c))
    return kept_df.select(*out)


# ---------------------------------------------------------------- outliers


def remove_outliers_iqr(
    df: DataFrame, columns: Sequence[str] | None = None, factor: float = 1.5
) -> DataFrame:
    """Keep rows within ``[Q1 - f*IQR, Q3 + f*IQR]``, one column after another.

    Each column's quartiles are taken over the rows that survived the previous
    columns; a NULL value drops the row.  Defaults to every numeric column in
    column order.  The bounds become literals, so the result is one scan with
    a chain of range filters.
    """
    if columns is None:
        columns = [
            f.name
            for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in _HIDDEN
        ]
    current = df
    for c in columns:
        q1, q3 = exact_quantiles(current, [c], [0.25, 0.75])[c]
        value = F.col(f"`{c}`").cast("double")
        if q1 is None:
            current = current.filter(F.lit(False))
            continue
        iqr = q3 - q1
        current = current.filter(value.between(q1 - factor * iqr, q3 + factor * iqr))
    return current


# ---------------------------------------------------------------- whole chain


@dataclass
class CleaningAudit:
    """Rows and columns before and after, and the rows each step removed."""

    steps: list[tuple[str, int, int]] = field(default_factory=list)

    def record(self, step: str, df: DataFrame) -> None:
        self.steps.append((step, df.count(), len(_visible(df))))

    def log(self, name: str) -> None:
        for step, n, columns, removed in self.rows():
            logger.info("%s, %s: %d rows, %d columns, %d rows removed", name, step, n, columns, removed or 0)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.rows(), "step string, row_count bigint, column_count int, rows_removed bigint"
        )

    def rows(self) -> list[tuple[str, int, int, int | None]]:
        """Step, rows and columns after it, and the rows it removed."""
        rows = []
        previous = None
        for step, n, cols in self.steps:
            removed = None if previous is None else previous - n
            rows.append((step, n, cols, removed))
            previous = n
        return rows


def clean_table(
    df: DataFrame,
    id_column: str | None = None,
    column_strategies: Mapping[str, object] | None = None,
    default_num_strategy: str = "median",
    default_cat_strategy: object = "N/A",
    clean_outliers: bool = False,
    outlier_cols: Sequence[str] | None = None,
    audit: CleaningAudit | None = None,
) -> DataFrame:
    """Names, types, duplicates, missing values and (optionally) outliers, in that order.

    ``df`` should carry the stored-order columns (``with_stored_order``) so
    that "first row per id" means file order.  ``id_column`` and the rule keys
    may be given in raw or cleaned form.  Intermediate results are written to
    the shared checkpoint folder before the statistics passes.
    """
    named = clean_column_names(df)
    if audit:
        audit.record("read", named)
    typed = infer_types(named)
    key = None
    if id_column is not None:
        key = snake_case(id_column)
        if key not in typed.columns:
            raise ValueError(f"unknown id column: {id_column}")
    deduped = materialize(remove_duplicates(typed, [key] if key else None))
    if audit:
        audit.record("remove_duplicates", deduped)
    rules = {snake_case(k): v for k, v in (column_strategies or {}).items()}
    filled = materialize(
        handle_missing_values(deduped, rules, default_num_strategy, default_cat_strategy, 0.5)
    )
    if audit:
        audit.record("handle_missing_values", filled)
    out = filled
    if clean_outliers:
        cols = [snake_case(c) for c in outlier_cols] if outlier_cols else None
        out = remove_outliers_iqr(filled, cols, 1.5)
        if audit:
            audit.record("remove_outliers_iqr", out)
    return out.drop(*_HIDDEN)


# ---------------------------------------------------------------- jobs

CLEANED_TABLES = (
    "store_staging_rows",
    "movie_catalog",
    "bank_accounts_raw",
    "supply_transactions",
    "country_indicators",
)


def column_name_map(spark: SparkSession, base_dir: str, tables=CLEANED_TABLES) -> DataFrame:
    """One row per column of each table: position, original and cleaned name."""
    rows = []
    for t in tables:
        original = read_table(spark, base_dir, t).columns
        for pos, (o, c) in enumerate(zip(original, clean_names(original)), start=1):
            rows.append((t, pos, o, c))
    return spark.createDataFrame(
        rows, "table_name string, position int, original_name string, clean_name string"
    )


def _bank(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_stored_order(read_table(spark, base_dir, "bank_accounts_raw"))


def bank_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return infer_types(clean_column_names(_bank(spark, base_dir)))


def clean_column_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_name_map(spark, base_dir)


def infer_column_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bank file with cleaned names, trimmed text and inferred timestamp and number types."""
    return infer_types(clean_column_names(read_table(spark, base_dir, "bank_accounts_raw")))


def remove_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first stored bank row of each customer id; logs how many rows were removed."""
    audit, bank = CleaningAudit(), _bank(spark, base_dir)
    audit.record("read", bank)
    kept = materialize(remove_duplicates(bank, ["CustomerID"]).drop(*_HIDDEN))
    audit.record("remove_duplicates", kept)
    audit.log("bank accounts")
    return kept


def handle_missing_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = infer_types(clean_column_names(read_table(spark, base_dir, "bank_accounts_raw")))
    return handle_missing_values(typed, BANK_RULES)


def remove_outliers_iqr_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_outliers_iqr(
        read_table(spark, base_dir, "country_indicators"), ["year", "pop", "lifeExp", "gdpPercap"]
    )


def clean_bank_accounts(spark: SparkSession, base_dir: str, audit: CleaningAudit | None = None) -> DataFrame:
    return clean_table(
        _bank(spark, base_dir),
        id_column="customer_id",
        column_strategies=BANK_RULES,
        clean_outliers=True,
        audit=audit,
    )


def clean_bank_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bank file after names, types, duplicates by customer id, fills and outlier removal."""
    audit = CleaningAudit()
    cleaned = clean_bank_accounts(spark, base_dir, audit)
    audit.log("bank accounts")
    return cleaned


def clean_bank_accounts_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns after each cleaning step of the bank file, and rows removed."""
    audit = CleaningAudit()
    clean_bank_accounts(spark, base_dir, audit)
    return audit.to_frame(spark)
