"""Whole-table ordered windows without moving every row into one task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` (a global row number,
rank, tile, lag, moving average or running total) makes Spark gather every
row into a single task.  The functions here compute the same values in a
distributed way, by one plan at every input size:

1. **Cut.**  ``repartitionByRange`` deals the rows to ranges of the sort order,
   each range is sorted, and the rows are written to the shared checkpoint
   folder with their range and their position in it.  Every later pass, and
   every re-run of a lost task, reads that same cut and sorts nothing again.
   There are as many ranges as ``spark.sql.shuffle.partitions``, the setting
   that sizes every other sort, unless the caller names a number.
2. **Local values.**  Sums and look-backs run within each range.
3. **Offsets.**  The totals of the earlier ranges, one row per range, are
   broadcast and added to the local values.

Rows and tiles need a total order: callers add a unique tie-breaker to the
sort key, so rows that tie on the leading keys are still spread over ranges.
Ranks and ``RANGE`` running totals must keep equal keys together; they are
computed on the *distinct* keys first (one row per key after a map-side
combine, so a key that holds a third of all rows costs one row), then joined
back.

Lag and moving averages look a fixed number of rows back.  For the first rows
of a range those rows lie in an earlier one; the last ``K`` rows of every
range form a small table that is broadcast and looked up by global position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType
from pyspark.sql.window import Window

from quarry.session import materialize

BUCKET = "__bucket"
KEY = "__sort_key"
LOCAL = "__local"
POS = "__pos"
BUCKET_ROWS = "__bucket_rows"


@dataclass(frozen=True)
class Order:
    """One sort key: column name and direction.  Nulls always sort last."""

    column: str
    descending: bool = False


def asc(column: str) -> Order:
    return Order(column, False)


def desc(column: str) -> Order:
    return Order(column, True)


def sort_columns(order: Sequence[Order]) -> list[Column]:
    return [
        F.col(o.column).desc_nulls_last() if o.descending else F.col(o.column).asc_nulls_last()
        for o in order
    ]


def _comparable_key(df: DataFrame, order: Sequence[Order]) -> Column:
    """A struct whose natural ordering equals ``order`` (nulls last).

    Each key contributes ``(is_null, value)``; a descending key is negated,
    so only numeric keys may descend.
    """
    parts = []
    for i, o in enumerate(order):
        c = F.col(o.column)
        parts.append(c.isNull().alias(f"n{i}"))
        if o.descending:
            if not isinstance(df.schema[o.column].dataType, NumericType):
                raise ValueError(f"descending order needs a numeric column: {o.column}")
            parts.append((-c).alias(f"v{i}"))
        else:
            parts.append(c.alias(f"v{i}"))
    return F.struct(*parts)


def _literal_struct(values: tuple, key_type: StructType) -> Column:
    return F.struct(
        *[
            F.lit(v).cast(field.dataType).alias(field.name)
            for v, field in zip(values, key_type.fields)
        ]
    )


def _cut(df: DataFrame, order: Sequence[Order], ranges: int | None = None) -> DataFrame:
    """``df`` cut into sorted ranges of ``order`` and stored, with each row's range and
    its 0-based position there."""
    wanted = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = sort_columns(order)
    # The id holds the partition in its upper 31 bits and the row's place there in the lower 33.
    placed = (
        df.repartitionByRange(wanted, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__place", F.monotonically_increasing_id())
    )
    return (
        materialize(placed)
        .withColumn(BUCKET, F.shiftright("__place", 33))
        .withColumn(LOCAL, F.col("__place").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("__place")
    )


def _offsets(cut: DataFrame, sums: dict[str, Column], how: str = "sum") -> DataFrame:
    """Per range: its row count, the rows before it and, for every weight, the total (or
    maximum) of all earlier ranges.

    One row per range; the prefix over them runs in one small task.
    """
    totals = cut.groupBy(BUCKET).agg(
        F.count(F.lit(1)).alias(BUCKET_ROWS), *[w.alias(f"__t_{n}") for n, w in sums.items()]
    )
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    rows_before = F.coalesce(F.sum(BUCKET_ROWS).over(before), F.lit(0)).alias("__rows_before")
    if how == "sum":
        prefix = [F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in sums]
    else:
        prefix = [F.max(f"__t_{n}").over(before).alias(f"__o_{n}") for n in sums]
    return totals.select(BUCKET, BUCKET_ROWS, rows_before, *prefix)


def _in_range() -> Window:
    return Window.partitionBy(BUCKET).orderBy(LOCAL)


def with_prefix_sums(
    df: DataFrame,
    order: Sequence[Order],
    weights: dict[str, Column],
    *,
    inclusive: bool = False,
    how: str = "sum",
    ranges: int | None = None,
) -> DataFrame:
    """Add, for every weight, its sum (or, with ``how="max"``, its maximum) over
    the rows before this one in ``order``.

    ``inclusive`` also counts the row itself.  The order must be total for the
    result to be deterministic.
    """
    if how not in ("sum", "max"):
        raise ValueError(f"how must be 'sum' or 'max': {how}")
    cut = _cut(df.withColumns({f"__w_{n}": w for n, w in weights.items()}), order, ranges)
    frame = _in_range().rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    agg = F.sum if how == "sum" else F.max
    local = cut.withColumns({f"__l_{n}": agg(f"__w_{n}").over(frame) for n in weights})
    out = local.join(F.broadcast(_offsets(cut, {n: agg(f"__w_{n}") for n in weights}, how)), BUCKET)
    for name in weights:
        left, right = F.col(f"__l_{name}"), F.col(f"__o_{name}")
        value = F.coalesce(left, F.lit(0)) + right if how == "sum" else F.greatest(left, right)
        out = out.withColumn(name, value)
    return _drop_helpers(out.drop(*[f"__{part}_{n}" for n in weights for part in "wlo"]))


def _with_positions(df: DataFrame, order: Sequence[Order], ranges: int | None = None) -> DataFrame:
    """``df`` cut into ranges, with the 0-based position of every row in the whole table."""
    cut = _cut(df, order, ranges)
    return cut.join(F.broadcast(_offsets(cut, {})), BUCKET).withColumn(POS, F.col("__rows_before") + F.col(LOCAL))


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(BUCKET, LOCAL, BUCKET_ROWS, POS, "__rows_before")


def global_row_number(
    df: DataFrame, order: Sequence[Order], name: str = "row_number", ranges: int | None = None
) -> DataFrame:
    """1-based position of each row in ``order`` (which must be total)."""
    return _drop_helpers(_with_positions(df, order, ranges).withColumn(name, F.col(POS) + 1))


def global_ntile(
    df: DataFrame, order: Sequence[Order], tiles: int, name: str = "ntile", ranges: int | None = None
) -> DataFrame:
    """Equal-count tiles 1..``tiles`` over the whole table.

    With ``n`` rows, ``q, r = divmod(n, tiles)``: the first ``r`` tiles hold
    ``q + 1`` rows and the others ``q``, as SQL's ``NTILE`` does.
    """
    out = _with_positions(df, order, ranges)
    q, r = divmod(out.count(), tiles)
    pos = F.col(POS)
    if q == 0:
        tile = pos + 1
    else:
        big = r * (q + 1)
        tile = F.when(pos < F.lit(big), F.expr(f"{POS} div {q + 1}") + 1).otherwise(
            F.expr(f"({POS} - {big}) div {q}") + F.lit(r + 1)
        )
    return _drop_helpers(out.withColumn(name, tile.cast("int")))


def _join_on_keys(df: DataFrame, keyed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-key results back to the rows, treating NULL keys as equal."""
    renamed = keyed
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"__k{i}")
    cond = [df[k].eqNullSafe(renamed[f"__k{i}"]) for i, k in enumerate(keys)]
    joined = df.join(renamed, cond)
    return joined.drop(*[f"__k{i}" for i in range(len(keys))])


def global_rank(
    df: DataFrame,
    order: Sequence[Order],
    name: str = "rank",
    *,
    dense: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """SQL ``RANK`` (or ``DENSE_RANK``) over the whole table; ties share a rank.

    Ranks come from the distinct keys with their row counts, so a heavily
    repeated key is a single row by the time anything is sorted.
    """
    keys = [o.column for o in order]
    # Written once: counting, sampling and ranking all read the distinct keys.
    distinct = materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__ties")))
    weight = F.lit(1) if dense else F.col("__ties")
    ranked = with_prefix_sums(distinct, order, {"__before": weight}, ranges=ranges)
    ranked = ranked.select(*keys, (F.col("__before") + 1).alias(name))
    return _join_on_keys(df, ranked, keys)


def global_running_total(
    df: DataFrame,
    order: Sequence[Order],
    value: str,
    name: str = "running_total",
    ranges: int | None = None,
) -> DataFrame:
    """SQL ``SUM(value) OVER (ORDER BY keys)`` with the default RANGE frame.

    Rows with equal keys share one total: the sum over every row whose key is
    at or before theirs.  Computed on per-key sums, then joined back.
    """
    keys = [o.column for o in order]
    per_key = materialize(
        df.groupBy(*keys).agg(
            F.sum(value).alias("__key_sum"), F.count(value).alias("__key_values")
        )
    )
    totals = with_prefix_sums(
        per_key,
        order,
        {"__run": F.col("__key_sum"), "__values": F.col("__key_values")},
        inclusive=True,
        ranges=ranges,
    )
    # As in SQL, the total stays NULL until a non-null value has been seen.
    totals = totals.select(*keys, F.when(F.col("__values") > 0, F.col("__run")).alias(name))
    return _join_on_keys(df, totals, keys)


def _tail_lookup(positioned: DataFrame, value: str, depth: int) -> DataFrame:
    """The last ``depth`` rows of every range: (position, value); no row is sorted again."""
    return positioned.filter(F.col(LOCAL) >= F.col(BUCKET_ROWS) - depth).select(
        F.col(POS).alias("__t_pos"), F.col(value).alias("__t_val")
    )


def _earlier_value(positioned: DataFrame, tails: DataFrame, back: int, alias: str) -> DataFrame:
    """Attach the value ``back`` rows earlier when that row lies in an earlier range."""
    t = tails.select(F.col("__t_pos").alias(f"{alias}_pos"), F.col("__t_val").alias(alias))
    joined = positioned.join(
        F.broadcast(t), F.col(POS) - back == F.col(f"{alias}_pos"), "left"
    ).drop(f"{alias}_pos")
    return joined.withColumn(alias, F.when(F.col(LOCAL) < back, F.col(alias)))


def global_lag(
    df: DataFrame,
    order: Sequence[Order],
    value: str,
    name: str = "lag",
    offset: int = 1,
    ranges: int | None = None,
) -> DataFrame:
    """SQL ``LAG(value, offset) OVER (ORDER BY ...)`` over the whole table."""
    positioned = _with_positions(df, order, ranges)
    out = positioned.withColumn("__in_bucket", F.lag(value, offset).over(_in_range()))
    out = _earlier_value(out, _tail_lookup(positioned, value, offset), offset, "__from_before")
    out = out.withColumn(
        name,
        F.when(F.col(LOCAL) >= offset, F.col("__in_bucket")).otherwise(F.col("__from_before")),
    )
    return _drop_helpers(out.drop("__in_bucket", "__from_before"))


def global_moving_average(
    df: DataFrame,
    order: Sequence[Order],
    value: str,
    name: str = "moving_average",
    rows: int = 3,
    ranges: int | None = None,
) -> DataFrame:
    """Mean of the non-null values of this row and up to ``rows - 1`` rows before it.

    Equals ``AVG(value) OVER (ORDER BY ... ROWS BETWEEN rows-1 PRECEDING AND
    CURRENT ROW)``; returned as double.
    """
    depth = rows - 1
    positioned = _with_positions(df, order, ranges)
    w = _in_range().rowsBetween(-depth, 0)
    out = positioned.withColumn("__s", F.sum(value).over(w)).withColumn(
        "__c", F.count(value).over(w)
    )
    if depth > 0:
        tails = _tail_lookup(positioned, value, depth)
        total = F.coalesce(F.col("__s"), F.lit(0))
        count = F.col("__c")
        for back in range(1, depth + 1):
            alias = f"__b{back}"
            out = _earlier_value(out, tails, back, alias)
            total = total + F.coalesce(F.col(alias), F.lit(0))
            count = count + F.when(F.col(alias).isNotNull(), 1).otherwise(0)
        out = out.withColumn("__s", total).withColumn("__c", count)
        out = out.drop(*[f"__b{back}" for back in range(1, depth + 1)])
    avg = F.when(F.col("__c") > 0, F.try_divide(F.col("__s"), F.col("__c"))).cast("double")
    return _drop_helpers(out.withColumn(name, avg).drop("__s", "__c"))


def count_before(
    df: DataFrame, orders: Sequence[Sequence[Order]], targets: Sequence[dict]
) -> tuple[int, list[list[int]]]:
    """Row count and, per ordering and target row, the number of rows strictly before it.

    One aggregate pass with one ``count_if`` per (ordering, target), no sort:
    the way to place a handful of rows (a top-k list) within full orderings.
    Targets are dicts holding the sort-key values of each row.
    """
    keys = [_comparable_key(df, order).alias(f"{KEY}{j}") for j, order in enumerate(orders)]
    keyed = df.select(*keys)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for j, order in enumerate(orders):
        key_type = keyed.schema[f"{KEY}{j}"].dataType
        for i, t in enumerate(targets):
            values = []
            for o in order:
                v = t[o.column]
                values.append(v is None)
                values.append(None if v is None else (-v if o.descending else v))
            bound = _literal_struct(tuple(values), key_type)
            aggs.append(F.count_if(F.col(f"{KEY}{j}") < bound).alias(f"__b{j}_{i}"))
    row = keyed.agg(*aggs).first()
    return int(row["__n"]), [
        [int(row[f"__b{j}_{i}"]) for i in range(len(targets))] for j in range(len(orders))
    ]


def ntile_of(position: int, rows: int, tiles: int) -> int:
    """Tile number (1-based) of the row at 0-based ``position`` among ``rows`` rows."""
    q, r = divmod(rows, tiles)
    big = r * (q + 1)
    if position < big:
        return position // (q + 1) + 1
    return (position - big) // q + r + 1
