"""Quality rules tried in the order that rejects most for the least work."""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

_SPACES = " \t\n\x0b\f\r"


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts that quality rules use; a null text counts as empty.

    Adds n_words (runs of characters other than ASCII white space), word_chars
    (characters in words), n_symbols (of ``#*$%&|<>``), n_dup_lines (lines with
    a word that equal an earlier line) and n_repeat_words (words in three-word
    windows found twice or more in the text).
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    bare = F.translate(whole, _SPACES, "")
    lines = F.filter(F.split(whole, "\n", -1), lambda x: F.translate(x, _SPACES, "") != "")
    out = docs.withColumns(
        {
            "__words": F.filter(F.split(whole, r"[\x20\x09-\x0D]+", -1), lambda x: x != ""),
            "__lines": lines,
            "word_chars": F.length(bare).cast("long"),
            "n_symbols": (F.length(bare) - F.length(F.translate(bare, "#*$%&|<>", ""))).cast("long"),
        }
    )
    # Hashes of the windows in order; the dummy keeps short texts free of windows.
    out = out.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "__windows": F.expr(
                """IF(size(__words) < 3, CAST(array() AS ARRAY<BIGINT>),
                   transform(sequence(0, greatest(size(__words) - 3, 0)),
                             i -> xxhash64(__words[i], __words[i + 1], __words[i + 2])))"""
            ),
        }
    ).drop("__words", "__lines")
    # Only texts with a repeated window are sorted to find where it stands.
    out = out.withColumn(
        "__sorted",
        F.expr(
            """IF(size(array_distinct(__windows)) = size(__windows), NULL,
               array_sort(transform(__windows, (h, i) -> struct(h, i))))"""
        ),
    ).drop("__windows")
    out = out.withColumn(
        "__repeated",
        F.expr(
            """array_sort(transform(filter(transform(__sorted, (x, j) -> struct(x.i AS i,
                   (j > 0 AND x.h = __sorted[greatest(j - 1, 0)].h)
                   OR (j < size(__sorted) - 1 AND x.h = __sorted[least(j + 1, size(__sorted) - 1)].h) AS twice)),
               x -> x.twice), x -> x.i))"""
        ),
    ).drop("__sorted")
    return out.withColumn(
        "n_repeat_words",
        F.expr(
            """CAST(coalesce(aggregate(__repeated, struct(-3 AS last, 0 AS words),
                   (a, i) -> struct(i AS last, a.words + least(3, i - a.last) AS words), a -> a.words), 0) AS BIGINT)"""
        ),
    ).drop("__repeated")


def measured_order(docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = 2000, seed: int = 0) -> list[str]:
    """Names of ``rules``, best first: by the share of rows rejected per second of work.

    Each rule runs alone on the same random sample of about ``sample_rows``
    rows.  The order changes the work, never which rows pass.
    """
    total = docs.count()
    sample = materialize(docs.sample(min(1.0, sample_rows / max(total, 1)), seed))
    rows = max(sample.count(), 1)
    worth = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        worth[name] = rejected / rows / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -worth[name])


def cascade(docs: DataFrame, rules: Mapping[str, Column], order: list[str] | None = None) -> DataFrame:
    """``docs`` with kept, and rejected_by: the first rule in ``order`` that rejects the row.

    Rules are conditions that hold for bad rows; null means no.  Later rules
    aren't evaluated for a row once one has rejected it.
    """
    tried = F.lit(None).cast("string")
    for name in reversed(order or measured_order(docs, rules)):
        tried = F.when(rules[name], F.lit(name)).otherwise(tried)
    return docs.withColumn("rejected_by", tried).withColumn("kept", F.col("rejected_by").isNull())


def quality_rules(text: str = "text") -> dict[str, Column]:
    """Rules for junk pages, over a text and its measures."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    capitals = F.length(F.regexp_replace(F.col(text), r"[^\p{Lu}]+", ""))
    marks = F.length(F.regexp_replace(F.col(text), r"[^!?]+", ""))
    return {
        "symbols": F.col("n_symbols") > 0.1 * chars,
        "repeated lines": F.col("n_dup_lines") * 10 > 5 * F.size(F.split(text, "\n")),
        "capitals": capitals > 0.5 * chars,
        "exclamations": marks > 0.5 * words,
        "word length": (chars > 25 * words) | (chars < 2 * words),
    }


def document_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules.

    Texts under 50 words, or with more than half their words in repeated
    windows, fail outright.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    order = measured_order(text_measures(docs.sample(0.02, 0)), quality_rules())
    judged = cascade(text_measures(docs).withColumn("base_failed", failed), {"base": F.col("base_failed")} | quality_rules(), ["base", *order])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
