"""Language identification with a string kernel.

Two texts are alike by the share of letter n-grams (one to three letters) that
occur in both; how often they occur does not count.  A sample of labelled
texts and some landmarks among them stand for all texts (Nyström's
approximation), and kernel ridge regression fits one language against the
rest.  A batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

UNKNOWN = "und"
SPACE = 32
SLICE = 1 << 20  # characters read at a time
ROWS = 64  # texts in one matrix product


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point: its letter in lower case, or a space for anything else."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for code in range(sys.maxunicode + 1):
        if (letter := chr(code)).isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def ngrams(text: str | None) -> np.ndarray:
    """The distinct n-grams of one to three letters, as sorted numbers; a run of other characters is one space.

    A text without letters has none.
    """
    parts = []
    for start in range(0, len(text or ""), SLICE):
        # Two characters more, so that no n-gram is lost between slices.
        codes = np.frombuffer(text[max(start - 2, 0) : start + SLICE].encode("utf-32-le", "surrogatepass"), np.uint32)
        found = np.concatenate([[SPACE], _letters()[codes], [SPACE]]).astype(np.uint64)
        found = found[np.append(True, (found[1:] != SPACE) | (found[:-1] != SPACE))]
        if len(found) > 1:
            pairs = (found[:-1] << np.uint64(21)) | found[1:]
            triples = (pairs[:-1] << np.uint64(21)) | found[2:]
            parts.append(np.unique(np.concatenate([found, pairs, triples])))
    return np.unique(np.concatenate(parts)) if parts else np.empty(0, np.uint64)


def presence(texts: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    """A row for each text: which of the n-grams ``known`` it has.

    Rows are scaled by all n-grams of the text, so the product of two rows is
    the kernel: the share of n-grams in common, 1 for equal sets.
    """
    found = np.zeros((len(texts), len(known)), np.float32)
    for row, grams in zip(found, texts):
        if len(grams):
            place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            row[place[known[place] == grams]] = 1 / np.sqrt(len(grams))
    return found


@dataclass(frozen=True)
class LanguageModel:
    """N-grams of the landmarks, and what each adds to the score of each language."""

    languages: tuple[str, ...]
    known: np.ndarray
    weights: np.ndarray

    def detect(self, text: str = "text") -> Column:
        """Struct of language and score (0 to 1) for the texts of a column.

        Texts that are null or have no letter are ``und`` with score 0, as are
        all texts where nothing was learned.
        """

        @F.pandas_udf("language string, score double")
        def detected(texts: pd.Series) -> pd.DataFrame:
            names = np.array(self.languages, object)
            found = []
            for start in range(0, len(texts), ROWS):
                grams = [ngrams(t) for t in texts.iloc[start : start + ROWS]]
                if not len(names):
                    found += [(UNKNOWN, 0.0)] * len(grams)
                    continue
                scores = presence(grams, self.known) @ self.weights
                best = scores.argmax(axis=1)
                top = np.clip(scores[np.arange(len(grams)), best], 0, 1)
                found += [(n, float(s)) if len(g) else (UNKNOWN, 0.0) for g, n, s in zip(grams, names[best], top)]
            return pd.DataFrame(found, columns=["language", "score"])

        return detected(F.col(text).cast("string"))


def fit(grams: list[np.ndarray], labels: list[str], landmarks: int = 240, ridge: float = 1e-4) -> LanguageModel:
    """Fit each language against the rest; the first ``landmarks`` texts carry the kernel."""
    languages = tuple(sorted(set(labels)))
    chosen = grams[:landmarks]
    known = np.unique(np.concatenate([np.empty(0, np.uint64), *chosen]))
    if not len(known):
        return LanguageModel((), known, np.empty((0, 0), np.float32))
    marks = presence(chosen, known)
    kernel = np.concatenate([presence(grams[i : i + ROWS], known) @ marks.T for i in range(0, len(grams), ROWS)])
    kernel = kernel.astype(float)
    target = (np.array(labels, object)[:, None] == np.array(languages, object)).astype(float)
    among = kernel[: len(chosen)] + 1e-6 * np.eye(len(chosen))
    solved = np.linalg.solve(kernel.T @ kernel + ridge * len(grams) * among, kernel.T @ target)
    # The landmarks' n-grams times their weights: texts need not meet the landmarks again.
    return LanguageModel(languages, known, (marks.T @ solved).astype(np.float32))


def train_language_model(
    docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", sample_rows: int = 2000, seed: int = 0
) -> LanguageModel:
    """Fit on a random sample of about ``sample_rows`` labelled texts, about as many of each language.

    Rows without label, text or letters teach nothing.  ``key`` only draws the
    sample.  The driver receives the sample's distinct n-grams, and no text.
    """
    rows = docs.select(F.col(text).cast("string").alias("text"), F.col(label).cast("string").alias("label"), key)
    rows = rows.filter("text IS NOT NULL AND label IS NOT NULL")
    counts = materialize(rows.groupBy("label").agg(F.count("*").alias("rows")))
    share = F.lit(sample_rows / max(counts.count(), 1)) / F.col("rows")
    drawn = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(10**9)) / 10**9

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: ngrams(t).tobytes())

    # Repeated keys are drawn together, hence the limit.
    sample = rows.join(counts, "label").filter(drawn < share).orderBy(drawn, "text").limit(2 * sample_rows)
    found = sample.select("label", packed("text").alias("grams")).toPandas()
    grams = [np.frombuffer(g, np.uint64) for g in found["grams"]]
    learned = [i for i, g in enumerate(grams) if len(g)]
    return fit([grams[i] for i in learned], [found["label"][i] for i in learned])


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        "lang",
        F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)).alias("held_out"),
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return docs.select("doc_id", "held_out", model.detect("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )
