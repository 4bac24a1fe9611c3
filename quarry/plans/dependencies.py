"""Which columns of a table determine which others, to design its tables and find contradictory rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

# Rows that one task holds at a time; a value with over a quarter of that is spread over tasks.
ROWS_PER_TASK = 200_000
# Stands for a missing value.
_MISSING = 0


def _code(df: DataFrame, column: str) -> Column:
    """The value as a 64-bit hash: among 30 million values, two share one with a chance of 1 in 40,000."""
    value = F.col(f"`{column}`")
    if dict(df.dtypes)[column] in ("double", "float"):
        value = value + F.lit(0.0)  # -0.0 becomes 0.0
    return F.when(value.isNull(), F.lit(_MISSING).cast("long")).otherwise(F.xxhash64(value.cast("string")))


def _rows(batches: list[pa.RecordBatch]) -> np.ndarray:
    return np.concatenate([b["codes"].flatten().to_numpy().reshape(b.num_rows, -1) for b in batches])


def _columns(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each column as numbers from 0 and the codes they stand for."""
    found = [pa.array(np.ascontiguousarray(column)).dictionary_encode() for column in rows.T]
    return [(c.indices.to_numpy().astype(np.int64), c.dictionary.to_numpy()) for c in found]


def _groups(x: np.ndarray, y: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of numbers, ordered by x, and their rows; y is below n."""
    pairs, rows = np.unique(x * n + y, return_counts=True)
    return pairs // n, pairs % n, rows


def _batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """Columns of one length; a single number fills its column."""
    n = max(np.size(c) for c in columns)
    filled = [np.full(n, c) if np.ndim(c) == 0 else c for c in columns]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(filled, schema)], schema=schema)


def _count_around(frequent: list[list[int]]):
    """Count the pairs of each row's column ``at`` with each other one; each of its values is whole in one task.

    Its own values are therefore summed up at once.  Frequent values of the
    other columns go on one by one, to be added up over tasks.
    """
    schema = pa.schema([(c, pa.int64()) for c in _FOUND])

    def count(at: int, dealt: np.ndarray) -> Iterator[pa.RecordBatch]:
        columns = _columns(dealt)
        x = columns[at][0]
        for other, (y, codes) in enumerate(columns):
            if other == at:
                continue
            of_x, of_y, rows = _groups(x, y, len(codes))
            first = np.flatnonzero(np.diff(of_x, prepend=-1))
            conflicting = (np.diff(first, append=len(of_x)) > 1).sum()
            deviating = len(x) - np.maximum.reduceat(rows, first).sum()
            yield _batch(schema, at, other, [None], len(first), conflicting, deviating)
            common = np.flatnonzero(np.isin(codes, frequent[other]))
            if len(common):
                most = np.zeros(len(codes), np.int64)
                np.maximum.at(most, of_y, rows)
                dependents, total = np.bincount(of_y), np.bincount(y)
                yield _batch(schema, other, at, codes[common], dependents[common], total[common], most[common])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := [b for b in batches if b.num_rows]):
            return
        at, rows = np.concatenate([b["at"].to_numpy() for b in held]), _rows(held)
        held.clear()
        for column in np.unique(at):
            chosen = at == column
            yield from count(column, rows if chosen.all() else rows[chosen])

    return run


# With a value: its dependents, rows, and rows of the most frequent dependent.
# Without: how many values there are, how many conflict, and the deviating rows.
_FOUND = ("i", "j", "value", "first", "second", "third")


def _count_frequent(frequent: list[list[int]], rows_at_once: int):
    """Count the pairs of two frequent or missing values, for every two columns."""
    schema = pa.schema([(c, pa.int64()) for c in ("i", "j", "x", "y", "rows")])

    def count(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _columns(_rows(held))
        common = [np.isin(codes, [*chosen, _MISSING])[x] for (x, codes), chosen in zip(columns, frequent)]
        for i, j in combinations(range(len(columns)), 2):
            both = common[i] & common[j]
            if both.any():
                (x, x_codes), (y, y_codes) = columns[i], columns[j]
                of_x, of_y, rows = _groups(x[both], y[both], len(y_codes))
                yield _batch(schema, i, j, x_codes[of_x], y_codes[of_y], rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held, n = [*held, batch], n + batch.num_rows
            if n >= rows_at_once:
                yield from count(held)
                held, n = [], 0
        if n:
            yield from count(held)

    return run


def _scans(rows: list[int], at_most: int) -> list[list[int]]:
    """The columns with rows to deal out, put together where they have ``at_most`` rows in all."""
    scans: list[list[int]] = []
    for column in sorted((c for c, n in enumerate(rows) if n), key=lambda c: -rows[c]):
        fitting = (s for s in scans if sum(rows[c] for c in s) + rows[column] <= at_most)
        if scan := next(fitting, None):
            scan.append(column)
        else:
            scans.append([column])
    return scans


def column_dependencies(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """How far each column fixes each other one, for every ordered pair of columns.

    Identical rows count once and rows without the determinant not at all; a
    missing dependent is a value of its own.  ``conflicting_values`` counts the
    determinant's values that occur with several dependents, ``deviating_rows``
    the rows to leave out so that none does.

    How often each value occurs settles all pairs with a key, a column that has
    another value in every row.  For the other columns the rows are dealt out
    once by each, so that a task holds all rows of its values and counts them
    against every other column on the spot.  Frequent values are not gathered:
    they are counted where their rows lie, and only the counts are brought
    together.  Columns with few other values are dealt out in one scan.
    """
    spark = df.sparkSession
    coded = materialize(df.distinct().select(*[_code(df, c).alias(f"c{i}") for i, c in enumerate(df.columns)]))
    most = rows_per_task // 4
    present, often = F.col("code") != _MISSING, F.col("count") > most
    per_column = (
        coded.select(F.posexplode(F.array(*coded.columns)).alias("i", "code"))
        .groupBy("i", "code")
        .count()
        .groupBy("i")
        .agg(
            F.sum("count").alias("all_rows"),
            F.coalesce(F.sum(F.when(present, F.col("count"))), F.lit(0)).alias("rows"),
            F.count_if(present).alias("values"),
            F.count_if(present & (F.col("count") > 1)).alias("repeated"),
            # Fewer than all_rows / most values for each column.
            F.collect_list(F.when(present & often, F.col("code"))).alias("frequent"),
            F.coalesce(F.sum(F.when(present & ~often, F.col("count"))), F.lit(0)).alias("infrequent_rows"),
        )
        .orderBy("i")
        .collect()
    )
    n_rows = per_column[0].all_rows if per_column else 0
    others = [c for c in per_column if c["values"] < n_rows]
    frequent = [c.frequent for c in others]
    rows = coded.select(F.array(*[f"c{c.i}" for c in others]).alias("codes"))
    found_columns = ", ".join(f"{c} long" for c in _FOUND)

    def deal(columns: list[int]) -> DataFrame:
        """The rows once for each of ``columns`` in which their value is neither frequent nor missing."""
        code = lambda i: F.col("codes")[i]
        wanted = [F.when(~code(i).isin([*frequent[i], _MISSING]), F.lit(i)) for i in columns]
        # Two tasks at least: a union of single partitions would run as one task.
        return (
            rows.select("codes", F.explode(F.array_compact(F.array(*wanted))).alias("at"))
            .repartition(n_rows // rows_per_task + 2, "at", code(F.col("at")))
            .mapInArrow(_count_around(frequent), found_columns)
        )

    scans = _scans([c.infrequent_rows for c in others], n_rows)
    found = materialize(reduce(DataFrame.union, map(deal, scans))) if scans else spark.createDataFrame([], found_columns)
    summed = found.filter("value IS NULL").select(
        "i", "j", F.col("first").alias("values"), F.col("second").alias("conflicting"), F.col("third").alias("deviating")
    )
    if any(frequent):
        pairs = materialize(
            rows.mapInArrow(_count_frequent(frequent, rows_per_task), "i long, j long, x long, y long, rows long")
            .groupBy("i", "j", "x", "y")
            .agg(F.sum("rows").alias("rows"))
        )
        parts = found.filter("value IS NOT NULL").toDF("i", "j", "value", "dependents", "rows", "most")
        for i, j, value in (("i", "j", "x"), ("j", "i", "y")):
            one_way = pairs.filter(F.col(value) != _MISSING)
            parts = parts.union(one_way.select(i, j, value, F.lit(1).cast("long"), "rows", "rows"))
        per_value = parts.groupBy("i", "j", "value").agg(
            F.sum("dependents").alias("dependents"), (F.sum("rows") - F.max("most")).alias("deviating")
        )
        summed = summed.union(
            per_value.select("i", "j", F.lit(1).cast("long"), (F.col("dependents") > 1).cast("long"), "deviating")
        )
    totals = summed.groupBy("i", "j").agg(
        F.sum("values").alias("determinant_values"),
        F.sum("conflicting").alias("conflicting_values"),
        F.sum("deviating").alias("deviating_rows"),
    )
    measures = ("determinant_values", "conflicting_values", "deviating_rows")
    place = {c.i: at for at, c in enumerate(others)}
    # A key occurs with each row of a value once, so all but one of them deviate.
    with_key = {c.i: (c["values"], c.repeated, c.rows - c["values"]) for c in per_column}
    every = spark.createDataFrame(
        [
            (place.get(i), place.get(j), df.columns[i], df.columns[j])
            + ((0, 0, 0) if i in place and j in place else with_key.get(i, (0, 0, 0)))
            for i, j in permutations(range(len(df.columns)), 2)
        ],
        "i long, j long, determinant string, dependent string, " + ", ".join(f"{m}_with_key long" for m in measures),
    )
    return every.join(totals, ["i", "j"], "left").select(
        "determinant", "dependent", *[F.coalesce(m, f"{m}_with_key").alias(m) for m in measures]
    )


def column_dependencies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dependencies between the columns of the staging export."""
    return column_dependencies(read_table(spark, base_dir, "store_staging_rows"))
