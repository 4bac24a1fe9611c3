"""Exact quantiles and modes without sorting or gathering a column.

Spark's exact ``percentile``, ``median`` and ``mode`` aggregates keep a map of
every distinct value of a group in a single buffer.  Here a mergeable sketch
first brackets each wanted rank between two values of the column.  A second
pass counts exactly what lies below, on and between them and gathers the few
values in between, which hold the rank.  Where these are still many, the same
two passes are repeated between the two values.

Quantiles interpolate linearly between the two neighbouring order statistics
at position ``p * (n - 1)`` (0-based), the common default of pandas, NumPy and
SQL's ``percentile_cont``.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of a sketch; its ranks are off by less than RANK_ERROR of the rows.  It is
# read at GRID + 1 evenly spaced ranks.
SKETCH, RANK_ERROR, GRID = 800, 0.006, 250


def lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation as NumPy computes it (stable near both ends)."""
    diff = b - a
    return b - diff * (1 - t) if t >= 0.5 else a + diff * t


@dataclass
class _Search:
    """The value at position ``p * (n - 1)`` of a column, sought between ``low`` and ``high``.

    Both ends may be the value sought; missing ends are open.  ``before`` counts
    the values below ``low``, ``inside`` those from ``low`` to ``high``.
    """

    column: str
    p: float
    low: float | None = None
    high: float | None = None
    before: int = 0
    inside: int = 0
    found: float | None = None

    def value(self) -> Column:
        return F.col(f"`{self.column}`").cast("double")

    def within(self) -> Column:
        value, inside = self.value(), F.lit(True)
        if self.low is not None:
            inside &= value >= self.low
        if self.high is not None:
            inside &= value <= self.high
        return F.when(inside, value)

    def bracket(self, values: list[float], total: int) -> tuple[float, float]:
        """Two of the sketch's ``values``, with the wanted position between them."""
        at = self.p * (total - 1) - self.before
        low = math.floor((math.floor(at) / self.inside - RANK_ERROR) * GRID)
        high = math.ceil(((math.ceil(at) + 1) / self.inside + RANK_ERROR) * GRID)
        return values[max(low, 0)], values[min(high, GRID)]

    def settle(self, low: float, high: float, counts: list[int], between: list[float] | None, total: int) -> None:
        """End or narrow the search by the exact counts of values below ``low``, on it, between, and on ``high``.

        ``between`` lists the values between the two, if they were gathered.
        """
        at = self.p * (total - 1)
        first, last = math.floor(at), math.ceil(at)
        below, lows, middle, highs = counts
        if first < below:  # the sketch erred
            self.high = low
        elif last >= below + lows + middle + highs:
            self.low, self.before = (high, below + lows + middle) if first >= below + lows + middle else (low, below)
        elif between is None and last >= below + lows and first < below + lows + middle:
            self.low, self.high, self.before = low, high, below
        else:
            ordered = [low, *sorted(between or []), high]
            starts = [below, *range(below + lows, below + lows + len(between or [])), below + lows + middle]
            picked = [ordered[bisect_right(starts, rank) - 1] for rank in (first, last)]
            self.found = lerp(*picked, at - first)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float], gathered: int = 20_000
) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles of several numeric columns at once.

    Returns ``{column: [quantile per fraction]}``; a column without values
    gives ``None`` for every fraction.  NaN counts as missing.  About
    ``gathered`` values at most reach the driver for each quantile.
    """
    clean = df.select(
        *(F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")).alias(c) for c in columns)
    )
    searches = [_Search(c, p) for c in columns for p in fractions]
    totals: dict[str, int] = {}
    ranks = F.array(*(F.lit(i / GRID) for i in range(GRID + 1)))
    while open_ := [s for s in searches if s.found is None and totals.get(s.column, 1)]:
        # Searches between the same two values share a sketch.
        ends = {(s.column, s.low, s.high): s for s in open_}
        sketches = clean.agg(
            *(F.kll_sketch_agg_double(s.within(), SKETCH).alias(f"s{i}") for i, s in enumerate(ends.values())),
            *(F.count(s.within()).alias(f"n{i}") for i, s in enumerate(ends.values())),
        )
        # A sketch without values has no quantiles to ask for.
        read = [F.when(F.col(f"n{i}") > 0, F.kll_sketch_get_quantile_double(f"s{i}", ranks)) for i in range(len(ends))]
        row = sketches.select(*read, *(f"n{i}" for i in range(len(ends)))).first()
        sketched = {key: (row[i], row[len(ends) + i]) for i, key in enumerate(ends)}
        brackets = []
        for s in open_:
            values, s.inside = sketched[s.column, s.low, s.high]
            total = totals.setdefault(s.column, s.inside)
            if total:
                brackets.append((s, s.bracket(values, total)))
        if not brackets:
            break
        exact = []
        for j, (s, (low, high)) in enumerate(brackets):
            value = s.value()
            exact += [
                F.count_if(value < low).alias(f"below{j}"),
                F.count_if(value == low).alias(f"lows{j}"),
                F.count_if((value == high) & F.lit(high > low)).alias(f"highs{j}"),
                F.count_if((value > low) & (value < high)).alias(f"between{j}"),
            ]
            if 3 * (RANK_ERROR + 1 / GRID) * s.inside <= gathered:
                exact.append(F.collect_list(F.when((value > low) & (value < high), value)).alias(f"values{j}"))
        counted = clean.agg(*exact).first().asDict()
        for j, (s, (low, high)) in enumerate(brackets):
            counts = [counted[f"{name}{j}"] for name in ("below", "lows", "between", "highs")]
            s.settle(low, high, counts, counted.get(f"values{j}"), totals[s.column])
    return {c: [s.found for s in searches if s.column == c] for c in columns}


def mode_value(df: DataFrame, column: str):
    """Most frequent non-null value, the smallest on ties; None for an empty column.

    A distributed top-1 over per-value counts.
    """
    top = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("__n"))
        .orderBy(F.col("__n").desc(), F.col(column).asc())
        .limit(1)
        .collect()
    )
    return top[0][column] if top else None
