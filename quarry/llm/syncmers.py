"""Document fingerprints from closed syncmers.

A run of K characters is chosen when the smallest hash among its inner runs
of S characters stands first or last.  That depends on the run alone, so an
edit elsewhere in the text never changes which runs are chosen.  The
fingerprint keeps the chosen runs whose hashes are below a fixed limit, with
their positions, so that it grows with the text and a shared passage leaves the
same runs in texts of any length.  Short texts keep all their runs, and so do
long ones with a share of 1.  Two texts are as alike as the runs that they share
in the same order, so that insertions and deletions cost only the runs they touch.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

K, S = 24, 12
# Share of its syncmers that a long text keeps, and how many a text keeps at least.
SHARE, LEAST = 1 / 8, 96
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 18


def _run_hashes(characters: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` characters, by doubling."""
    out, have = (characters.astype(np.uint64) + np.uint64(1)) * _STEP, 1
    out ^= out >> np.uint64(31)
    while have < size:
        grow = min(have, size - have)
        out = (out[:-grow] * _STEP) ^ out[grow:]
        out ^= out >> np.uint64(29)
        have += grow
    return out * _STEP


def syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the closed syncmers of ``text``; a shorter text is one run."""
    characters = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    if not len(characters):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    if len(characters) < K:
        return _run_hashes(characters, len(characters)), np.zeros(1, np.int64)
    hashes, places = [], []
    for start in range(0, len(characters) - K + 1, _BLOCK):
        part = characters[start : start + _BLOCK + K - 1]
        inner = _run_hashes(part, S)
        runs = len(part) - K + 1
        least = inner[:runs].copy()
        for i in range(1, K - S + 1):
            np.minimum(least, inner[i : i + runs], out=least)
        chosen = np.flatnonzero((least == inner[:runs]) | (least == inner[K - S : K - S + runs]))
        hashes.append((inner[chosen] * _STEP) ^ inner[chosen + K - S])
        places.append(chosen + start)
    return np.concatenate(hashes) * _STEP, np.concatenate(places)


def _limit(share: float) -> int:
    """The 40-bit hash below which that share of all syncmers lies."""
    return int(share * 2**40)


def fingerprint(text: str | None, share: float = SHARE) -> str:
    """Syncmers as hash:position in hex, by ascending hash; empty without text.

    The ``share`` with the smallest hashes, or ``LEAST`` if these are more; 1 keeps all.
    """
    hashes, places = syncmers(text or "")
    kept, first = np.unique(hashes >> np.uint64(24), return_index=True)
    size = max(LEAST, int(np.searchsorted(kept, np.uint64(_limit(share)))))
    return " ".join(f"{h:x}:{p:x}" for h, p in zip(kept[:size].tolist(), places[first[:size]].tolist()))


def _complete_to(anchors: dict[int, int], share: float) -> float:
    """The hash up to which a fingerprint holds all syncmers of its text."""
    return max(_limit(share) - 1, *anchors) if len(anchors) >= LEAST else float("inf")


def _longest_rise(values: list[int]) -> int:
    """Length of the longest strictly rising subsequence."""
    ends: list[int] = []  # the least last value of a rise of each length
    for value in values:
        at = bisect_left(ends, value)
        ends[at : at + 1] = [value]
    return len(ends)


def likeness(left: str, right: str, share: float = SHARE) -> float:
    """Share of anchors that both texts have in the same order, from 0 to 1.

    It is taken over the hashes up to which both fingerprints are complete, which
    estimates the share over all syncmers, and equals it for fingerprints made with
    a ``share`` of 1.  Two empty texts are alike.
    """
    if left == right:
        return 1.0
    x, y = ({int(h, 16): int(p, 16) for h, p in (a.split(":") for a in f.split())} for f in (left, right))
    end = min(_complete_to(x, share), _complete_to(y, share))
    shared = sorted((x[h], y[h]) for h in x.keys() & y.keys() if h <= end)
    return _longest_rise([place for _, place in shared]) / sum(h <= end for h in x.keys() | y.keys())


def fingerprint_batches(
    batches: Iterator[pa.RecordBatch], text: str, name: str, share: float = SHARE
) -> Iterator[pa.RecordBatch]:
    """Arrow batches with the fingerprint of ``text`` added as ``name``.

    For jobs that do more with the texts in the same Python worker.
    """
    for batch in batches:
        found = pa.array([fingerprint(t.as_py(), share) for t in batch[text]], pa.string())
        yield pa.record_batch([*batch.columns, found], [*batch.schema.names, name])


def with_fingerprint(
    docs: DataFrame, text: str = "text", name: str = "fingerprint", share: float = SHARE
) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` in column ``name``, which it replaces.

    Null and empty texts have an empty fingerprint; equal texts have equal ones.
    """
    given = docs.drop(name)
    return given.mapInArrow(
        lambda batches: fingerprint_batches(batches, text, name, share), given.withColumn(name, F.lit("")).schema
    )


def likeness_of(left: str | Column, right: str | Column, share: float = SHARE) -> Column:
    """``likeness`` of two fingerprint columns, both made with this ``share``."""

    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(a, b, share) for a, b in zip(left, right)], dtype=float)

    return F.pandas_udf(alike, DoubleType())(left, right)
