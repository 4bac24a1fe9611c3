"""Word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word pairs; every task combines its own counts before
the shuffle.  The merged counts are sorted arrays in the shared folder, which
the workers map into memory to score texts, so the model may exceed a
worker's memory.

A pair is stored as one 64-bit number, the two words' places in the sorted
word table, and therefore exactly.  Places of 32 bits allow four billion
distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrays import ArrayFolder, new_folder
from quarry.llm.text import word_hashes, words
from quarry.sources.tables import read_table

# Key of the token that ends every text; words hash to it with probability 2**-64.
END = np.uint64(0)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpacked(cell: pa.Scalar, dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(cell.as_buffer()), dtype)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sums of their counts (one column or several)."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return keys[first], np.add.reduceat(counts, first, axis=0) if len(first) else counts


def _pieces(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row a shard with its packed keys and counts; keys ascend within a shard."""
    order = np.argsort(shards, kind="stable")
    shards, keys, counts = shards[order], keys[order], counts[order]
    found, begin = np.unique(shards, return_index=True)
    ends = [*begin[1:], len(shards)]
    return pa.record_batch(
        {
            "shard": pa.array(found, pa.int64()),
            "keys": pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(begin, ends)]),
            "counts": pa.array([_packed(counts[a:b]) for a, b in zip(begin, ends)]),
        }
    )


_PIECES = "shard long, keys binary, counts binary"


def _merged(table: pa.Table, columns: int = 1) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.cumsum(_unpacked(cell, np.uint64), dtype=np.uint64) for cell in table["keys"]]
    counts = np.concatenate([_unpacked(cell, np.int64) for cell in table["counts"]])
    return _summed(np.concatenate(keys), counts.reshape(-1, columns) if columns > 1 else counts)


def _tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words, then the end."""
    return np.append(word_hashes(words(text)), END)


def _blocks(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with all their tokens and each text's number of tokens."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            tokens = [_tokens(t.as_py()) for t in part["text"]]
            yield part, np.concatenate(tokens), np.fromiter(map(len, tokens), np.int64, len(tokens))


def _tallies(counts: np.ndarray) -> list[int]:
    """How many entries have the counts 1, 2, 3 and 4."""
    return [int((counts == i).sum()) for i in range(1, 5)]


def discounts(tallies: list[int]) -> np.ndarray:
    """Amounts taken off counts of 0, 1, 2, and 3 or more, from the numbers of counts 1 to 4.

    Where a number is missing, as in small collections, they are 0.5, 1 and 1.5.
    """
    one, two, three, four = tallies
    if not (one and two and three and four):
        return np.array([0.0, 0.5, 1.0, 1.5])
    share = one / (one + 2 * two)
    found = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.array([0.0, *(min(max(d, 0.1), k + 0.9) for k, d in enumerate(found))])


@dataclass(frozen=True)
class Model:
    """Folders of the counts, and the figures that hold for all words."""

    words: ArrayFolder
    pairs: ArrayFolder
    figures: ArrayFolder  # by place, in the word shards; one more for the start of a text
    offsets: np.ndarray  # place of each word shard's first word
    tokens: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pair_types: int
    unseen: float  # share of the lower order left to all words alike

    @property
    def distinct(self) -> int:
        return int(self.offsets[-1])

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and count of each ascending word hash; the place of unknown words is -1."""
        place, count = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        for shard, which, at in self.words.find("word", hashes):
            place[which] = self.offsets[shard] + at
            count[which] = self.words.load("count", shard, np.int64)[at]
        return place, count

    def word_figures(self, places: np.ndarray) -> np.ndarray:
        """For each place: uses as first word of a pair, partners seen once, twice, more; words seen before it."""
        out = np.zeros((len(places), 5), np.int64)
        shards = np.searchsorted(self.offsets, places, "right") - 1
        for shard in np.unique(shards[places >= 0]):
            mine = shards == shard
            figures = self.figures.load("figures", int(shard), np.int64).reshape(-1, 5)
            out[mine] = figures[places[mine] - self.offsets[shard]]
        return out

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        """Counts of the pairs with these keys, in any order."""
        shards = _pair_shards(keys, self.pairs)
        order = np.lexsort((keys, shards))
        cuts = np.searchsorted(shards[order], np.arange(self.pairs.shards + 1))
        out = np.zeros(len(keys), np.int64)
        for shard in np.flatnonzero(np.diff(cuts)):
            mine = order[cuts[shard] : cuts[shard + 1]]
            stored = self.pairs.load("pair", int(shard), np.uint64)
            if len(stored):
                at = np.minimum(np.searchsorted(stored, keys[mine]), len(stored) - 1)
                counts = self.pairs.load("count", int(shard), np.uint32)[at]
                out[mine] = np.where(stored[at] == keys[mine], counts, 0)
        return out

    def probabilities(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Probability of each second word after the first, both given by place.

        The place after the last word's stands for the start of a text.
        """
        places, back = np.unique(np.concatenate([first, second]), return_inverse=True)
        figures = self.word_figures(places)
        before = figures[back[len(first) :], 4]
        lower = self.unseen / (self.distinct + 1)
        if self.pair_types:
            lower = lower + np.maximum(before - self.word_discounts[np.minimum(before, 3)], 0) / self.pair_types
        uses, *partners = figures[back[: len(first)], :4].T
        known = (first >= 0) & (second >= 0)
        counts = np.zeros(len(first), np.int64)
        keys, spread = np.unique(_pair_keys(first[known], second[known]), return_inverse=True)
        counts[known] = self.pair_counts(keys)[spread]
        seen = np.maximum(uses, 1)
        left = sum(d * n for d, n in zip(self.pair_discounts[1:], partners)) / seen
        upper = np.maximum(counts - self.pair_discounts[np.minimum(counts, 3)], 0) / seen
        return np.where(uses > 0, upper + left * lower, lower)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)


def _pair_shards(keys: np.ndarray, folder: ArrayFolder) -> np.ndarray:
    """A word's pairs spread over up to eight shards, however often it occurs."""
    salt = (((keys & np.uint64(2**32 - 1)) * _STEP) >> np.uint64(61)).astype(np.int64)
    return (folder.shard_of((keys >> np.uint64(32)) * _STEP) + salt) % folder.shards


def _word_pairs(tokens: np.ndarray, lengths: np.ndarray, start: int) -> np.ndarray:
    """The place before each token; ``start`` before a text's first."""
    before = np.roll(tokens, 1)
    before[np.cumsum(lengths) - lengths] = start
    return before


def train(docs: DataFrame) -> Model:
    """Count the words and word pairs of ``docs`` (column text; null: an empty text)."""
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string").alias("text"))
    folder = new_folder(spark)

    def count_words(batches):
        for _, tokens, _ in _blocks(batches, 10_000):
            keys, counts = np.unique(tokens, return_counts=True)
            yield _pieces(folder.shard_of(keys), keys, counts)

    def keep_words(key, table):
        keys, counts = _merged(table)
        folder.save("word", key[0].as_py(), keys)
        folder.save("count", key[0].as_py(), counts)
        return pa.table({"shard": [key[0].as_py()], "types": [len(keys)], "tokens": [int(counts.sum())]})

    found = (
        texts.mapInArrow(count_words, _PIECES)
        .groupBy("shard")
        .applyInArrow(keep_words, "shard long, types long, tokens long")
        .collect()
    )
    sizes = np.zeros(folder.shards, np.int64)
    for row in found:
        sizes[row.shard] = row.types
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    if offsets[-1] >= 2**32 - 1:
        raise ValueError("more than four billion distinct words")
    folder.publish(spark, "word", "count")

    pairs, by_place = new_folder(spark), new_folder(spark)
    none = np.zeros(4)
    counted = Model(folder, pairs, by_place, offsets, sum(r.tokens for r in found), none, none, 0, 1.0)

    def count_pairs(batches):
        for _, tokens, lengths in _blocks(batches, 10_000):
            known, back = np.unique(tokens, return_inverse=True)
            second = counted.places(known)[0][back]
            first = _word_pairs(second, lengths, counted.distinct)
            keys, counts = np.unique(_pair_keys(first, second), return_counts=True)
            yield _pieces(_pair_shards(keys, pairs), keys, counts)

    def keep_pairs(key, table):
        shard = key[0].as_py()
        keys, counts = _merged(table)
        pairs.save("pair", shard, keys)
        pairs.save("count", shard, np.minimum(counts, 2**32 - 1).astype(np.uint32))
        pairs.save("tally", shard, np.array(_tallies(counts), np.int64))
        # Uses of each first word and its partners by their counts; predecessors of each second word.
        first, second = (keys >> np.uint64(32)), keys & np.uint64(2**32 - 1)
        left = np.stack([counts, counts == 1, counts == 2, counts > 2, np.zeros_like(counts)], 1)
        a, sums = _summed(first, left)
        b, before = np.unique(second, return_counts=True)
        right = np.zeros((len(b), 5), np.int64)
        right[:, 4] = before
        places, figures = _summed(np.concatenate([a, b]), np.concatenate([sums, right]))
        shards = np.minimum(np.searchsorted(offsets, places.astype(np.int64), "right") - 1, folder.shards)
        return pa.Table.from_batches([_pieces(shards, places, figures)])

    def keep_figures(key, table):
        shard = key[0].as_py()
        places, figures = _merged(table, 5)
        size = sizes[shard] if shard < folder.shards else 1
        dense = np.zeros((size, 5), np.int64)
        dense[places.astype(np.int64) - offsets[shard]] = figures
        by_place.save("figures", shard, dense)
        return pa.table(
            {"tallies": [_tallies(dense[:, 4])], "types": [int(dense[:, 4].sum())], "more": [int((dense[:, 4] > 2).sum())]}
        )

    rows = (
        texts.mapInArrow(count_pairs, _PIECES)
        .groupBy("shard")
        .applyInArrow(keep_pairs, _PIECES)
        .groupBy("shard")
        .applyInArrow(keep_figures, "tallies array<long>, types long, more long")
        .collect()
    )
    if not rows:  # without texts, nothing follows a start
        by_place.save("figures", folder.shards, np.zeros((1, 5), np.int64))
    pairs.publish(spark, "pair", "count", "tally")
    by_place.publish(spark)
    of_pairs = [0, 0, 0, 0]
    for shard in range(pairs.shards):
        tally = pairs.load("tally", shard, np.int64)
        of_pairs = [a + int(b) for a, b in zip(of_pairs, tally)] if len(tally) else of_pairs
    of_words = [sum(r.tallies[i] for r in rows) for i in range(4)]
    types, lower = sum(r.types for r in rows), discounts(of_words)
    left = lower[1] * of_words[0] + lower[2] * of_words[1] + lower[3] * sum(r.more for r in rows)
    return Model(
        folder, pairs, by_place, offsets, counted.tokens, discounts(of_pairs), lower, types, left / types if types else 1.0
    )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the log10 probability of every text and what it is made of.

    Adds n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score (single words, add-one smoothing) and score (the
    model's).  A text's perplexity is 10 ** (-score / n_tokens).
    """
    added = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    names = [c.split()[0] for c in added.split(", ")]
    given = docs.drop(*names)
    schema = given.drop("text").schema
    for column in added.split(", "):
        schema = schema.add(*column.split())

    def run(batches):
        for part, tokens, lengths in _blocks(batches):
            begin = np.cumsum(lengths) - lengths
            known, back = np.unique(tokens, return_inverse=True)
            place, count = (x[back] for x in model.places(known))
            base = np.log10((count + 1) / (model.tokens + model.distinct + 1))
            chance = np.log10(model.probabilities(_word_pairs(place, lengths, model.distinct), place))
            columns = [
                lengths,
                np.add.reduceat((count > 0).astype(np.int64), begin),
                np.full(len(lengths), model.tokens, np.int64),
                np.add.reduceat(base, begin),
                np.add.reduceat(chance, begin),
            ]
            rest = part.drop_columns(["text"])
            yield pa.record_batch([*rest.columns, *map(pa.array, columns)], [*rest.schema.names, *names])

    return given.withColumn("text", F.col("text").cast("string")).mapInArrow(run, schema)


def held_out_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of the documents outside the held-out seventh."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
    return score(docs, train(docs.filter(~F.col("held_out"))))
