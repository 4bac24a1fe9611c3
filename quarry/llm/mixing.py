"""Mixing sources to target weights over a tree such as domain, language, source.

Weights divide the token budget among a node's children, level by level.
What a child cannot supply goes to its siblings first; only what the whole
family cannot supply goes back to the level above.  Each leaf then reads its
documents in a seeded order, epoch after epoch, up to its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.word_bpe import token_count, tokenizer_file
from quarry.session import materialize
from quarry.sources.tables import read_table

# A leaf's order is cut into this many slices; only the slice in which the
# budget ends has to be sorted.
SLICES = 4096


def leaf_budgets(
    supply: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple[str, ...], float] | None = None,
    total: int | None = None,
    max_epochs: int = 1,
) -> DataFrame:
    """Token budget of every leaf.

    ``supply`` has a row per leaf with the columns of ``levels`` and tokens.
    ``weights`` maps a path from the root to its weight among its siblings (1
    where missing; 0 leaves it out).  ``total`` defaults to the supply of one
    epoch; no leaf is read more than ``max_epochs`` times.
    """
    spark = supply.sparkSession
    given = spark.createDataFrame(
        [("\x1f".join(path), float(w)) for path, w in (weights or {}).items()], "__path string, __weight double"
    )

    def path(depth: int):
        return F.concat_ws("\x1f", *levels[:depth])

    weighted = supply.withColumn("__open", F.lit(1.0))
    for depth in range(1, len(levels) + 1):
        weighted = (
            weighted.withColumn("__path", path(depth))
            .join(F.broadcast(given), "__path", "left")
            .withColumn(f"__weight_{depth}", F.coalesce("__weight", F.lit(1.0)))
            .withColumn("__open", F.when(F.col("__weight") <= 0, 0.0).otherwise(F.col("__open")))
            .drop("__path", "__weight")
        )
    weighted = materialize(
        weighted.filter("__open > 0 AND tokens > 0").withColumn("__limit", F.col("tokens") * float(max_epochs))
    )
    budget = supply.agg(F.coalesce(F.lit(total), F.sum("tokens")).cast("double").alias("__budget"))
    for depth in range(1, len(levels) + 1):
        above, here = list(levels[: depth - 1]), list(levels[:depth])
        nodes = weighted.groupBy(*here).agg(
            F.sum("__limit").alias("__limit"), F.first(f"__weight_{depth}").alias("__weight")
        )
        nodes = nodes.join(budget, above) if above else nodes.join(F.broadcast(budget))
        # The share per unit of weight rises while children run short and falls
        # once they do not, so its maximum is what the others receive.
        family = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        ranked = family.orderBy(F.col("__limit") / F.col("__weight"), levels[depth - 1])
        used = F.coalesce(F.sum("__limit").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("__weight").over(ranked.rowsBetween(0, Window.unboundedFollowing))
        budget = (
            nodes.withColumn("__share", (F.col("__budget") - used) / open_weight)
            .withColumn("__share", F.max("__share").over(family))
            .select(*here, F.least("__limit", F.col("__weight") * F.col("__share")).alias("__budget"))
        )
    return weighted.select(*levels, "tokens").join(
        budget.select(*levels, F.round("__budget").cast("long").alias("budget")), list(levels)
    )


def mix(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple[str, ...], float] | None = None,
    total: int | None = None,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: str | None = None,
) -> DataFrame:
    """The documents to train on: ``docs`` with a column epoch, a row for each reading.

    ``docs`` needs doc_id, text and the columns of ``levels``; null levels are a
    group of their own, the same as empty ones.  Column ``tokens`` has each
    document's number of tokens, and text is not needed then.  Without it a text
    counts a token for every four bytes begun, an estimate that differs between
    languages.  Documents without tokens are left out.  In its last epoch a leaf stops with the document that reaches the
    budget.  Equal rows are read in no set order.
    """
    amount = F.col(tokens).cast("long") if tokens else F.ceil(F.octet_length(F.col("text").cast("string")) / 4)
    names = [f"__level_{i}" for i in range(len(levels))]
    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = docs.drop("epoch").withColumns(
        {n: F.coalesce(F.col(c).cast("string"), F.lit("")) for n, c in zip(names, levels)}
        | {"__tokens": amount, "__drawn": drawn, "__slice": F.pmod(drawn, F.lit(SLICES))}
    )
    slices = materialize(
        rows.filter("__tokens > 0").groupBy(*names, "__slice").agg(F.sum("__tokens").alias("__amount"))
    )
    supply = slices.groupBy(*names).agg(F.sum("__amount").alias("tokens"))
    budgets = leaf_budgets(supply, names, weights, total, max_epochs).select(
        *names,
        F.expr("CAST(budget DIV tokens AS INT)").alias("__full"),
        (F.col("budget") % F.col("tokens")).alias("__rest"),
    )
    order = Window.partitionBy(*names).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.withColumn("__before", F.coalesce(F.sum("__amount").over(order), F.lit(0))).join(budgets, names)
    # The last slice that begins within the budget is the one in which it ends.
    ends = materialize(
        before.groupBy(*names, "__full", "__rest").agg(
            F.max(F.when(F.col("__before") < F.col("__rest"), F.struct("__slice", "__before"))).alias("__end")
        ).select(
            *names, "__full", "__rest",
            F.coalesce("__end.__slice", F.lit(-1)).alias("__cut"), F.coalesce("__end.__before", F.lit(0)).alias("__cut_at"),
        )
    )
    placed = rows.filter("__tokens > 0").join(ends, names)
    whole = placed.filter("__slice <> __cut").withColumn("__times", F.col("__full") + (F.col("__slice") < F.col("__cut")).cast("int"))
    within = Window.partitionBy(*names).orderBy("__drawn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = placed.filter("__slice = __cut").withColumn(
        "__so_far", F.col("__cut_at") + F.sum("__tokens").over(within) - F.col("__tokens")
    )
    last = last.withColumn("__times", F.col("__full") + (F.col("__so_far") < F.col("__rest")).cast("int")).drop("__so_far")
    return (
        whole.unionByName(last)
        .filter("__times > 0")
        .select(*docs.drop("epoch").columns, F.explode(F.sequence(F.lit(1), "__times")).alias("epoch"))
    )


def mixed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents mixed evenly over domains, languages and sources, with up to four readings.

    The domain is the text's form: long from 4,000 characters on, else short.
    English weighs as much as the other languages together.
    """
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("domain", F.when(F.length("text") >= 4000, "long").otherwise("short"))
    weights = {(domain, "en"): 3.0 for domain in ("long", "short")}
    counted = materialize(
        docs.select("doc_id", "domain", "lang", "source", "n_chars", token_count("text", tokenizer_file()).alias("n_tokens"))
    )
    mixed = mix(counted, ["domain", "lang", "source"], weights, max_epochs=4, seed=1, tokens="n_tokens")
    return mixed.select("doc_id", "domain", "lang", "source", "n_chars", "epoch")
