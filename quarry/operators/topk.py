"""Top-k selections.

``orderBy(...).limit(k)`` is planned as ``TakeOrderedAndProject``: every task
keeps its own k best rows and only those reach the final merge, so a top-k
never sorts or shuffles the whole input.  Callers pass a unique tie-breaker so
that the cut is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows when ``k`` is None)."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def top_and_bottom(df: DataFrame, key: str, tie_breaker: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest and the ``k`` with the smallest ``key``, each once.

    Ties are broken by ``tie_breaker`` ascending in both lists; a row in both
    lists appears once.
    """
    best = df.orderBy(F.col(key).desc(), F.col(tie_breaker)).limit(k)
    worst = df.orderBy(F.col(key).asc(), F.col(tie_breaker)).limit(k)
    return best.unionByName(worst).distinct()


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, dense: bool = True
) -> DataFrame:
    """All rows whose (dense) rank within their group is at most ``k``.

    Spark pushes the rank limit below the window's sort (``WindowGroupLimit``),
    so each task keeps only the leading rows of every group before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    rank = F.dense_rank() if dense else F.row_number()
    return df.withColumn("__rank", rank.over(w)).filter(F.col("__rank") <= k).drop("__rank")
