"""Near-duplicate documents by b-bit MinHash signatures and exact confirmation.

A text's signature keeps the low four bits of 252 minima, packed into 16
longs.  Bands of six full minima propose candidates; the bit counts of the
packed signatures estimate each candidate's similarity, corrected for chance
agreement of the kept bits; the full shingle sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from quarry.llm.components import connected_components
from quarry.llm.text import shingle_set, words
from quarry.session import materialize
from quarry.sources.tables import read_table

BANDS, ROWS, BITS = 42, 6, 4
_HASHES = BANDS * ROWS
_LONGS = math.ceil(_HASHES * BITS / 64)
# Bands that would compare a node with more others than this are searched by rare shingles.
_CROWD = 64
_RANDOM = np.random.default_rng(7).integers(0, 2**32, (2, _HASHES), dtype=np.uint32)
_FACTORS, _OFFSETS = (_RANDOM[0] | np.uint32(1))[:, None], _RANDOM[1][:, None]


def _minima(shingles: np.ndarray) -> np.ndarray:
    folded = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    least = np.full(_HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(folded), 2048):
        part = _FACTORS * folded[None, start : start + 2048] + _OFFSETS
        part ^= part >> np.uint32(15)
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _packed(minima: np.ndarray) -> list[int]:
    low = np.zeros(_LONGS * 64 // BITS, np.uint8)
    low[:_HASHES] = minima & np.uint32(2**BITS - 1)
    return (low[::2] | (low[1::2] << 4)).view(np.int64).tolist()


def _band_keys(minima: np.ndarray) -> list[int]:
    rows = minima.reshape(BANDS, ROWS)
    return [xxh3_64_intdigest(row.tobytes(), i) - 2**63 for i, row in enumerate(rows)]


def _text_key(text: str | None) -> bytes:
    return xxh3_128_digest(b" ".join(words(text)))


def _signatures(size: int):
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("version", pa.int64()),
            ("node", pa.binary()),
            ("n_shingles", pa.int64()),
            ("bands", pa.list_(pa.int64())),
            ("signature", pa.list_(pa.int64())),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            keys = zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist())
            for key, text in zip(keys, batch["text"]):
                shingles = shingle_set(text := text.as_py(), size)
                if len(shingles):
                    minima = _minima(shingles)
                    rows.append((*key, _text_key(text), len(shingles), _band_keys(minima), _packed(minima)))
                else:
                    rows.append((*key, None, 0, None, None))
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def _confirm(percent: int, size: int):
    """Keep the pairs whose full shingle sets are at least ``percent`` per cent alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(4096)(lambda text: shingle_set(text, size))
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = shingles(left.as_py()), shingles(right.as_py())
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _shingles(size: int):
    """Every shingle of each node's text, with the number of its shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, text in zip(batch["node"], batch["text"]):
                found = shingle_set(text.as_py(), size).view(np.int64)
                yield pa.record_batch(
                    {
                        "node": pa.array([node.as_py()] * len(found), pa.binary()),
                        "n": pa.array(np.full(len(found), len(found))),
                        "shingle": pa.array(found),
                    }
                )

    return run


def rare_shingles(texts: DataFrame, percent: int, size: int) -> DataFrame:
    """The shingles (node, n, shingle, rest) by which any two texts alike enough find each other.

    Each text's shingles are sorted from the rarest to the commonest.  Two texts
    share nothing before their first common shingle, so from there on each must
    hold as many as their likeness takes: ``rest`` counts them, without those of
    one text only, which find nobody.  Returned are the shingles with enough
    left for the shortest text that has them too.
    """
    every = materialize(
        texts.select("node", "text").mapInArrow(_shingles(size), "node binary, n long, shingle long")
    )
    repeated = (
        every.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("n").alias("shortest")).filter("texts > 1")
    )
    # One list per text, no longer than the text itself.
    common = (
        every.join(repeated, "shingle")
        .groupBy("node", "n")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle", "shortest"))).alias("common"))
    )
    # A partner has at least ``percent`` per cent of the text's own number.
    places = F.expr(f"n - (n * {percent} + 99) DIV 100 + 1 - (n - size(common))").cast("int")
    first = F.slice("common", F.lit(1), F.greatest(places, F.lit(0)))
    return (
        common.select("node", "n", F.size("common").alias("shared"), F.posexplode(first).alias("place", "s"))
        .select("node", "n", "s.shingle", (F.col("shared") - F.col("place")).alias("rest"), "s.shortest")
        .filter(_enough(F.col("rest"), F.col("n") + F.col("shortest"), percent))
        .drop("shortest")
    )


def _enough(shared: Column, both: Column, percent: int) -> Column:
    """Whether two sets of ``both`` shingles in all are alike enough with ``shared`` in common."""
    return (100 + percent) * shared >= percent * both


def pairs_across(rows: DataFrame, key: str, alike: Column) -> DataFrame:
    """Pairs (a, b) of nodes with a common ``key`` but different components for which ``alike`` holds.

    ``rows`` has the key, node, component and signature; ``alike`` reads the
    signatures as left and right.  Each pair has a member outside the key's
    largest component, so only those outside are compared with all: a large
    group of near copies costs nothing unless others share its keys.
    """
    parts = rows.groupBy(key, "component").agg(F.count("*").alias("nodes"))
    largest = (
        parts.groupBy(key)
        .agg(F.max_by("component", F.struct("nodes", "component")).alias("largest"), F.count("*").alias("parts"))
        .filter("parts > 1")
    )
    placed = rows.join(largest, key).select(key, "node", "component", "signature", "largest")
    outside = placed.filter("component <> largest").select(
        key, F.col("node").alias("a"), F.col("component").alias("x"), F.col("signature").alias("left")
    )
    every = placed.select(
        key,
        F.col("node").alias("b"),
        F.col("component").alias("y"),
        F.col("signature").alias("right"),
        (F.col("component") == F.col("largest")).alias("inside"),
    )
    return (
        outside.join(every, key)
        .filter((F.col("x") != F.col("y")) & (F.col("inside") | (F.col("a") < F.col("b"))) & alike)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def estimated_similarity(x: str, y: str):
    """Similarity of two packed signature columns, from the bits in which they differ.

    Unequal minima still agree in their low bits once in 2**BITS times; the
    estimate takes that share off.
    """
    ones = int("1" * 16, 16)
    differ = None
    for i in range(_LONGS):
        bits = F.col(x)[i].bitwiseXOR(F.col(y)[i])
        for shift in (2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        count = F.bit_count(bits.bitwiseAND(F.lit(ones)))
        differ = count if differ is None else differ + count
    chance = 2.0**-BITS
    return ((1 - differ / F.lit(float(_HASHES))) - chance) / (1 - chance)


def _least_estimate(percent: int) -> float:
    """The lowest estimate worth confirming: four standard errors below the limit."""
    chance = 2.0**-BITS
    agree = chance + percent / 100 * (1 - chance)
    return percent / 100 - 4 * math.sqrt(agree * (1 - agree) / _HASHES) / (1 - chance)


def near_duplicates(docs: DataFrame, percent: int = 85, shingle_words: int = 5) -> DataFrame:
    """Component and set size of every document.

    ``docs`` needs doc_id and text; other columns are ignored.  Documents are
    linked when their sets of distinct ``shingle_words``-word shingles share at
    least ``percent`` per cent of their union.  Returns a row for each input
    row: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (whether that is the document itself).  Texts that are null
    or have no words link with nothing.

    Equal texts count as one node.  Every node is first compared with the most
    copied text among those it shares a band with, which joins large groups of
    near copies without pairing their members.  Nodes that share a band but no
    component afterwards are then compared directly, so that no link between
    two components is missed.  Where a band holds many such nodes, as pages with
    the same menu do, they are compared only if they share one of their rarest
    shingles, which all pairs alike enough do.
    """
    source = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).withColumn("version", F.xxhash64("text"))
    # Rows may repeat a doc_id with other texts, so a text is found by both.
    known_id = F.coalesce("doc_id", F.lit(0)).alias("id")
    signed = materialize(
        source.mapInArrow(
            _signatures(shingle_words),
            "doc_id long, version long, node binary, n_shingles long, bands array<long>, signature array<long>",
        )
    )
    nodes = materialize(
        signed.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min(F.struct(known_id, "version")).alias("place"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
            F.first("signature").alias("signature"),
        )
    )
    banded = nodes.select("node", "copies", F.explode("bands").alias("band"))
    crowded = (
        banded.groupBy("band")
        .agg(F.count("*").alias("members"), F.max(F.struct("copies", "node")).alias("most"))
        .filter("members > 1")
        .select("band", F.col("most.node").alias("centre"))
    )
    shared = materialize(banded.join(crowded, "band").select("band", "node", "centre"))
    involved = shared.select("node").distinct().join(nodes.select("node", "place.*"), "node")
    texts = materialize(
        source.select(known_id, "version", "text")
        .join(involved, ["id", "version"])
        .dropDuplicates(["node"])
        .select("node", "text")
    )

    signature = nodes.select("node", "signature")
    left = signature.toDF("a", "left")
    right = signature.toDF("b", "right")
    alike = estimated_similarity("left", "right")
    least = _least_estimate(percent)

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
        return materialize(
            both.select("a", "b", "left", "right").mapInArrow(
                _confirm(percent, shingle_words), "a binary, b binary"
            )
        )

    stars = (
        shared.filter("node <> centre")
        .select(F.col("node").alias("a"), F.col("centre").alias("b"))
        .distinct()
        .join(left, "a")
        .join(right, "b")
        .select("a", "b", alike.alias("alike"))
        .filter(F.col("alike") >= least)
        .groupBy("a")
        .agg(F.max_by("b", "alike").alias("b"))
    )
    links = confirmed(stars)
    joined = connected_components(links)

    placed = shared.join(joined, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component")
    )
    # Nodes outside a band's largest component: the others each node is compared with.
    split = (
        placed.groupBy("band", "component")
        .agg(F.count("*").alias("nodes"))
        .groupBy("band")
        .agg((F.sum("nodes") - F.max("nodes")).alias("outside"))
        .filter("outside > 0")
    )
    apart = materialize(placed.join(split, "band").join(signature, "node"))
    crowd = materialize(apart.filter(F.col("outside") > _CROWD).select("node", "component", "signature").distinct())
    # Pairs within the crowd are left to its own search.
    few = (
        apart.filter(F.col("outside") <= _CROWD)
        .join(crowd.select("node", F.lit(True).alias("crowded")), "node", "left")
        .withColumn("signature", F.struct("signature", F.coalesce("crowded", F.lit(False)).alias("crowded")))
    )
    likely = estimated_similarity("left.signature", "right.signature") >= least
    direct = pairs_across(few, "band", ~(F.col("left.crowded") & F.col("right.crowded")) & likely)
    rare = rare_shingles(texts.join(crowd.select("node"), "node"), percent, shingle_words)
    sized = rare.join(crowd, "node").withColumn("signature", F.struct("signature", "n", "rest"))
    possible = _enough(F.least("left.rest", "right.rest"), F.col("left.n") + F.col("right.n"), percent)
    by_shingle = pairs_across(sized, "shingle", possible & likely)
    pairs = direct.union(by_shingle).distinct()
    component = connected_components(links.union(confirmed(pairs)))

    found = component.join(nodes.select("node", "doc_id"), "node")
    first = found.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    known = nodes.select("node", F.col("doc_id").alias("own_id")).join(
        component.join(first, "component").select("node", "first_id"), "node", "left"
    )
    labelled = known.select("node", F.coalesce("first_id", "own_id").alias("first_id"))
    return (
        signed.select("doc_id", "node", "n_shingles")
        .join(labelled, "node", "left")
        .withColumn("component_id", F.coalesce("first_id", "doc_id"))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def near_duplicate_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document (five-word shingles, 85 per cent)."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
