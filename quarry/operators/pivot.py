"""Pivots onto a fixed list of values.

Spark's ``pivot().sum()`` leaves NULL where a group has no matching row and
needs an extra pass to discover values when none are given.  A fixed pivot is
one conditional aggregate per listed value, computed with a map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_fixed(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    value: str,
    values: Sequence[str],
    suffix: str = "",
) -> DataFrame:
    """One column per listed value: the sum of ``value`` where ``column`` equals it, else 0.

    Every group appears, even one without any matching row.
    """
    return df.groupBy(*keys).agg(
        *[
            F.sum(F.when(F.col(column) == F.lit(v), F.col(value)).otherwise(F.lit(0))).alias(
                f"{v}{suffix}"
            )
            for v in values
        ]
    )
