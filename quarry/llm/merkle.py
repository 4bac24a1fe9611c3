"""Merkle manifest of a table: a digest for every row, and a root that vouches for all of them.

Rows are the leaves.  A parent's children are spread into one column for each
of its slots by conditional aggregates; all slots together hash to the
parent, and all but a row's own slot are that row's siblings, which prove
later that the row belongs to the root.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.running import with_running_totals
from quarry.session import materialize

# Levels are built within blocks of at most this many neighbouring nodes; one
# shuffle and one sort serve all levels of a block.
BLOCK = 4096


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and its text; null is '-'."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        framed = F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        parts.append(F.coalesce(framed, F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: str, proof: str = "proof") -> Column:
    """The root that follows from a leaf and its proof; any other leaf gives another root."""
    return F.aggregate(
        F.col(proof), F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256)
    )


def _climb(nodes: DataFrame, fanout: int, most: int) -> DataFrame:
    """Add __top (root of the node's group) and __proof (its siblings, from the lowest level up).

    ``nodes`` has __group, __place (from 0), __nodes (the group's number of
    nodes, at most ``most``) and __node.
    """
    levels = max(1, int(math.log(BLOCK, fanout) + 1e-9))
    slots = [f"__slot_{level}" for level in range(levels)]
    place = {s: F.expr(f"__place DIV {fanout**i} % {fanout}") for i, s in enumerate(slots)}
    above = ["__group", "__block", *reversed(slots)]
    climbed = (
        nodes.withColumns({"__block": F.expr(f"__place DIV {fanout**levels}"), "__top": F.col("__node"), **place})
        .repartition("__group", "__block")
        .sortWithinPartitions(*above)
    )
    for level, slot in enumerate(slots):
        if fanout**level >= most:
            break
        parent = Window.partitionBy(*above[: len(above) - level - 1])
        children = [f"__child_{i}" for i in range(fanout)]
        climbed = climbed.withColumns(
            {c: F.coalesce(F.max(F.when(F.col(slot) == i, F.col("__top"))).over(parent), F.lit("")) for i, c in enumerate(children)}
        )
        others = lambda keep: F.concat(F.lit(""), *(F.when(keep(i), F.col(c)).otherwise("") for i, c in enumerate(children)))
        # A group that is down to one node has its root already.
        open_ = F.col("__nodes") > fanout**level
        climbed = climbed.withColumns(
            {
                f"__step_{level}": F.when(
                    open_,
                    F.struct(
                        others(lambda i: F.col(slot) > i).alias("before"), others(lambda i: F.col(slot) < i).alias("after")
                    ),
                ),
                "__top": F.when(open_, F.sha2(F.concat(*children), 256)).otherwise(F.col("__top")),
            }
        ).drop(*children)
    steps = [c for c in climbed.columns if c.startswith("__step_")]
    empty = F.array().cast("array<struct<before:string,after:string>>")
    climbed = materialize(
        climbed.withColumn("__proof", F.array_compact(F.array(*steps)) if steps else empty).drop(*steps, *slots)
    )
    size = fanout**levels
    if most <= size:
        return climbed.drop("__block")
    blocks = climbed.filter(F.col("__place") % size == 0).select(
        "__group",
        F.col("__block").alias("__place"),
        F.expr(f"(__nodes + {size - 1}) DIV {size}").alias("__nodes"),
        F.col("__top").alias("__node"),
    )
    upper = _climb(blocks, fanout, -(-most // size)).select(
        "__group", F.col("__place").alias("__block"), "__top", F.col("__proof").alias("__upper")
    )
    return (
        climbed.drop("__top")
        .join(upper, ["__group", "__block"])
        .withColumn("__proof", F.concat("__proof", "__upper"))
        .drop("__upper", "__block")
    )


def merkle_manifest(leaves: DataFrame, group: str, key: str, leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """``leaves`` with subroot (of the row's group), root (of the table) and proof.

    Within each ``group`` the leaves ascend by ``key``; rows with equal keys
    follow each other by ``leaf``, so the root does not depend on how the table
    is stored.  Every ``fanout`` consecutive nodes hash to their parent (a last
    run may be shorter) until one is left, the group's subroot; the subroots,
    in the order of their groups, make up the root in the same way.  Null
    groups and keys come first.  ``proof`` holds a step for each level from
    the leaf to the root, with the siblings before and after the row's own
    node.  Columns named subroot, root or proof are replaced.  An empty table
    stays empty.
    """
    given = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    order = [group, key, leaf]
    rows = materialize(with_running_totals(leaves.select(*given, F.lit(1).alias("__one")), order, "__one"))
    # A group is known by the place of its first row, which is never null.
    groups = materialize(
        rows.groupBy(F.col(group).alias("__name")).agg(F.min("__row").alias("__group"), F.count("*").alias("__nodes"))
    )
    n_groups, most = groups.agg(F.count("*"), F.coalesce(F.max("__nodes"), F.lit(0))).first()
    nodes = (
        rows.join(groups, F.col(group).eqNullSafe(F.col("__name")))
        .withColumns({"__place": F.col("__row") - F.col("__group"), "__node": F.col(leaf)})
        .select(*given, "__group", "__nodes", "__place", "__node")
    )
    climbed = _climb(nodes, fanout, most)
    subroots = climbed.filter("__place = 0").select(F.col("__group").alias("__first"), "__top", F.lit(1).alias("__one"))
    ranked = with_running_totals(subroots, ["__first"], "__one").select(
        "__first",
        F.lit(0).alias("__group"),
        F.col("__row").alias("__place"),
        F.lit(n_groups).alias("__nodes"),
        F.col("__top").alias("__node"),
    )
    tops = _climb(ranked, fanout, n_groups).select(
        F.col("__first").alias("__group"), F.col("__top").alias("root"), F.col("__proof").alias("__rest")
    )
    return climbed.join(tops, "__group").select(
        *given, F.col("__top").alias("subroot"), "root", F.concat("__proof", "__rest").alias("proof")
    )
