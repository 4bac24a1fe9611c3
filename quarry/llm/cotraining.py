"""Quality classifier trained from two views of a document.

One classifier sees the text's content, the other only the metadata that
came with the page.  Over some rounds each labels the unlabelled documents
that it is surest of for the other.  Both are then calibrated on labels
that neither has seen and combined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

_HASHED = {"lang": 8, "source": 16}


def content_features(text: str = "text") -> dict[str, Column]:
    """Shares that describe how a text is written; all 0 for null and empty texts."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.split(whole, r"\s+")
    n_words, chars = F.size(words), F.greatest(F.length(whole), F.lit(1))
    lacks = lambda pattern: F.length(F.regexp_replace(whole, pattern, "")) / chars
    without = lambda listed: (F.length(whole) - F.length(F.translate(whole, listed, ""))) / chars
    repeats = F.expr(
        f"""aggregate(split(coalesce(CAST({text} AS STRING), ''), '\\\\s+'), struct('' AS last, 0 AS n),
            (a, w) -> struct(w AS last, a.n + IF(w = a.last AND w <> '', 1, 0) AS n), a -> a.n)"""
    )
    return {
        "symbols": without("#*$%&<>"),
        "bars": without("|"),
        "marks": without("!?"),
        "digits": without("0123456789"),
        "capitals": lacks(r"[^\p{Lu}]+"),
        "word_length": F.least(chars / n_words, F.lit(50)) / 10,
        "repeats": repeats / n_words,
        "length": F.log1p(n_words) / 10,
    }


def metadata_features(docs: DataFrame) -> dict[str, Column]:
    """Language and source, hashed to a few columns each, and the stated length; missing ones are 0."""
    found = {}
    for name, size in _HASHED.items():
        if name in docs.columns:
            place = F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(size))
            found |= {f"{name}_{i}": F.coalesce((place == i) & F.col(name).isNotNull(), F.lit(False)).cast("double") for i in range(size)}
    if "n_chars" in docs.columns:
        stated = F.coalesce(F.col("n_chars").cast("double"), F.lit(0.0))
        found |= {"stated": F.log1p(F.greatest(stated, F.lit(0.0))) / 10, "short": (stated < 300).cast("double")}
    return found


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps; the first weight is the intercept.

    Columns are scaled to equal spread, so that the penalty, which matters where
    labels are few, holds all of them back alike.
    """
    spread = x.std(axis=0) if len(x) else np.zeros(x.shape[1])
    spread = np.where(spread > 1e-9, spread, 1.0)
    x = np.column_stack([np.ones(len(x)), x / spread])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights / np.append(1.0, spread)


def _margin(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(weights[0] + x @ weights[1:], -30, 30)


@dataclass(frozen=True)
class QualityModel:
    """Weights of both views, and of their margins in the combined probability."""

    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, docs: DataFrame, text: str = "text") -> Column:
        """Probability that a document of ``docs`` is good, as an SQL expression."""

        def margin(weights: np.ndarray, features: dict[str, Column]) -> Column:
            total = F.lit(float(weights[0]))
            for w, x in zip(weights[1:], features.values()):
                total = total + F.lit(float(w)) * x
            return F.greatest(F.lit(-30.0), F.least(F.lit(30.0), total))

        a, b, c = map(float, self.combined)
        z = a + b * margin(self.content, content_features(text)) + c * margin(self.metadata, metadata_features(docs))
        return 1 / (1 + F.exp(-z))


def _held_out_margins(x: np.ndarray, taught: np.ndarray, use: set[int], labels: np.ndarray) -> np.ndarray:
    """Margin of every known row by a view fitted without that row's quarter of the labels."""
    margins = np.zeros(len(labels))
    # A quarter of either label, so that rare bad documents are in each.
    for i in range(4):
        fold = np.concatenate([np.flatnonzero(labels == label)[i::4] for label in (0, 1)])
        rows = sorted(use.difference(fold.tolist()))
        margins[fold] = _margin(x[fold], _fit(x[rows], taught[rows]))
    return margins


def cotrain(x: np.ndarray, y: np.ndarray, labels: np.ndarray, rounds: int = 3, sure: float = 0.97) -> tuple:
    """Weights of views ``x`` and ``y`` and of their combination.

    ``labels`` holds 1 (good), 0 (bad) or -1 (unknown).  In each round a view
    passes on at most a tenth of the unknown rows for either label, the surest
    first.  How sure it may be is measured on labels it was fitted without, so
    a view that knows nothing teaches nothing.  The combination is calibrated
    on such labels too.
    """
    known, unknown = np.flatnonzero(labels >= 0), np.flatnonzero(labels < 0)
    views, truth = [x, y], labels[known].astype(float)
    taught = [labels.astype(float), labels.astype(float)]
    use = [set(known.tolist()), set(known.tolist())]
    for turn in range(rounds + 1):
        weights = [_fit(v[rows := sorted(u)], t[rows]) for v, u, t in zip(views, use, taught)]
        held_out = np.column_stack([_held_out_margins(v, t, u, labels)[known] for v, u, t in zip(views, use, taught)])
        if turn == rounds or not len(unknown):
            break
        for view, other in ((0, 1), (1, 0)):
            scale = _fit(held_out[:, [view]], truth)
            p = 1 / (1 + np.exp(-_margin(_margin(views[view][unknown], weights[view])[:, None], scale)))
            for label, certainty in ((1.0, p), (0.0, 1 - p)):
                best = np.argsort(-certainty, kind="stable")[: max(1, len(unknown) // 10)]
                best = unknown[best[certainty[best] >= sure]]
                taught[other][best] = label
                use[other].update(best.tolist())
    return *weights, _fit(held_out, truth)


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 40_000, seed: int = 0) -> QualityModel:
    """Fit on about ``sample_rows`` documents: labelled ones up to a half, the rest drawn from all.

    ``labels`` has doc_id and quality (1 good, 0 bad); null labels count as
    unknown.  However rare the labels are in the collection, the sample holds
    them.  Only the sample's features reach the Spark driver, some 30 numbers a
    row.
    """
    content, metadata = content_features(), metadata_features(docs)
    columns = {f"c_{k}": v for k, v in content.items()} | {f"m_{k}": v for k, v in metadata.items()}
    rated = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("__quality"))
    chosen = materialize(rated.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(sample_rows // 2))
    share = (sample_rows - chosen.count()) / max(docs.count(), 1)
    # At most half a sample of ids is copied to the executors, whatever the size of the tables.
    found = docs.drop("__quality").join(F.broadcast(chosen), "doc_id", "left")
    sample = materialize(
        found.filter(F.col("__quality").isNotNull() | (F.rand(seed) < share)).select(
            "doc_id", "__quality", *(v.alias(k) for k, v in columns.items())
        )
    )
    rows = sample.orderBy("doc_id").fillna(-1, ["__quality"]).toPandas()
    x, y = (rows[[c for c in columns if c[0] == kind]].to_numpy(float) for kind in "cm")
    return QualityModel(*cotrain(x, y, rows["__quality"].to_numpy(int)))


def classify(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """``docs`` with quality_score (0 to 1) and kept (a score of ``least`` or more)."""
    return docs.withColumn("quality_score", model.score(docs)).withColumn("kept", F.col("quality_score") >= least)


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return classify(docs, model).select("doc_id", "quality_score", "kept")
