"""Byte-level BPE over a table of distinct words, and decoding through a table of pieces.

Texts repeat their words, so every distinct word of the collection is encoded
once.  The words' ids are kept in a sorted table that the workers map into
memory and join back to the texts by position; texts never leave their tasks.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from quarry.llm.arrays import ArrayFolder, new_folder, spans
from quarry.sources.tables import read_table

# How byte-level BPE splits a text into words: English endings, then runs of
# letters, digits or other characters with one space before, then white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)


class _Splitter:
    """Splits texts into words; strings of special tokens stay whole."""

    def __init__(self, tokenizer_json: str):
        special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.special = set(special)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def __call__(self, text: str | None) -> list[str]:
        if not text:
            return []
        if not any(s in text for s in self.special):
            return WORD.findall(text)
        parts = self.cut.split(text)
        return [w for p in parts for w in ([p] if p in self.special else WORD.findall(p))]


@lru_cache(1)
def _splitter(tokenizer_json: str) -> _Splitter:
    return _Splitter(tokenizer_json)


def _key(word: str) -> int:
    return xxh3_64_intdigest(word.encode())


def _distinct_words(tokenizer_json: str, folder: ArrayFolder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = _splitter(tokenizer_json)
        seen: set[str] = set()

        def out():
            found = list(seen)
            keys = np.fromiter(map(_key, found), np.uint64, len(found))
            return pa.record_batch({"shard": pa.array(folder.shard_of(keys)), "word": pa.array(found, pa.string())})

        for batch in batches:
            for text in batch["text"]:
                seen.update(split(text.as_py()))
                if len(seen) > 150_000:
                    yield out()
                    seen.clear()
        yield out()

    return run


@lru_cache(1)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    """One tokenizer a worker; it uses the task's own core only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_shard(tokenizer_json: str, folder: ArrayFolder):
    def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        found = table["word"].unique().to_pylist()
        keys = np.fromiter(map(_key, found), np.uint64, len(found))
        order = np.argsort(keys)
        tokenizer = _tokenizer(tokenizer_json)
        lengths, ids = [], []
        for start in range(0, len(found), 1000):
            part = tokenizer.encode_batch_fast([found[i] for i in order[start : start + 1000]], add_special_tokens=False)
            coded = [e.ids for e in part]
            lengths.append(np.fromiter(map(len, coded), np.int64, len(coded)))
            ids.append(np.fromiter(chain.from_iterable(coded), np.uint32))
        shard = key[0].as_py()
        folder.save("word", shard, keys[order])
        folder.save("end", shard, np.cumsum(np.concatenate(lengths)))
        folder.save("ids", shard, np.concatenate(ids))
        return pa.table({"shard": [shard], "words": [len(found)]})

    return run


def word_table(docs: DataFrame, tokenizer_json: str) -> ArrayFolder:
    """Encode every distinct word of ``docs`` (column text) once; the table of their ids."""
    spark = docs.sparkSession
    folder = new_folder(spark)
    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        _distinct_words(tokenizer_json, folder), "shard long, word string"
    )
    found.groupBy("shard").applyInArrow(_encode_shard(tokenizer_json, folder), "shard long, words long").agg(
        F.sum("words")
    ).collect()
    folder.publish(spark, "word", "end", "ids")
    return folder


class _Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


def _join_ids(texts: Iterator[str | None], split: _Splitter, folder: ArrayFolder) -> Iterator[np.ndarray]:
    """The ids of each text: its words' ids from the table, in the words' order."""
    codes = _Codes()
    coded = [np.fromiter(map(codes.__getitem__, split(t)), np.int64) for t in texts]
    keys = np.fromiter(map(_key, codes), np.uint64, len(codes))
    order = np.argsort(keys)
    starts, lengths, parts, base = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64), [], 0
    for shard, which, place in folder.find("word", keys[order]):
        ends, ids = folder.load("end", shard, np.int64), folder.load("ids", shard, np.uint32)
        begin = np.where(place > 0, ends[place - 1], 0)
        length = ends[place] - begin
        parts.append(ids[spans(begin, length)])
        starts[order[which]] = base + np.cumsum(length) - length
        lengths[order[which]] = length
        base += len(parts[-1])
    flat = np.concatenate(parts) if parts else np.empty(0, np.uint32)
    for words in coded:
        yield flat[spans(starts[words], lengths[words])]


def _encode_texts(tokenizer_json: str, folder: ArrayFolder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = _splitter(tokenizer_json)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = list(_join_ids((t.as_py() for t in part["__text"]), split, folder))
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                token_ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32)))
                rest = part.drop_columns(["__text"])
                yield pa.record_batch([*rest.columns, token_ids], [*rest.schema.names, "token_ids"])

    return run


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's JSON, from ``path`` or from the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``docs`` with a column token_ids (array of int), replacing one of that name.

    The ids equal those of the tokenizer run on the whole text without added
    special tokens, truncation and padding.  Null and empty texts have no ids.
    """
    folder = word_table(docs, tokenizer_json)
    given = docs.drop("token_ids")
    schema = given.withColumn("token_ids", F.lit(None).cast("array<int>")).schema
    return given.withColumn("__text", F.col("text").cast("string")).mapInArrow(
        _encode_texts(tokenizer_json, folder), schema
    )


@lru_cache(1)
def _counter(tokenizer_json: str) -> Encoding:
    """The same vocabulary as ranks: a rank is an id, as a byte-level vocabulary lists its pieces in merge order."""
    data, ends = pieces(tokenizer_json)
    special = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
    taken = set(special.values())
    ranks = {data[start:end].tobytes(): i for i, (start, end) in enumerate(pairwise([0, *ends])) if i not in taken}
    return Encoding("counter", pat_str=WORD.pattern, mergeable_ranks=ranks, special_tokens=special)


def token_count(text: str, tokenizer_json: str) -> Column:
    """Number of token ids that ``encode`` gives the texts of column ``text``.

    Needs one pass and no table of words, as only the number is wanted.
    """

    def length(text: str | None) -> int:
        if not text:
            return 0
        try:
            return len(_counter(tokenizer_json).encode_to_numpy(text, allowed_special="all"))
        except ValueError:  # white space too long for the counter's pattern
            return len(_tokenizer(tokenizer_json).encode(text, add_special_tokens=False).ids)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(length).astype("int64")

    return count(F.col(text).cast("string"))


def pieces(tokenizer_json: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all vocabulary pieces, one after another, and the end of each id's piece."""
    # Byte-level vocabularies write printable bytes as themselves and the
    # others as the characters from U+0100 on, in the bytes' order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    model = json.loads(tokenizer_json)
    piece = {i: bytes(byte_of[c] for c in p) for p, i in model["model"]["vocab"].items()}
    piece |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}
    table = [piece.get(i, b"") for i in range(max(piece) + 1)]
    return np.frombuffer(b"".join(table), np.uint8), np.cumsum([len(p) for p in table])


def decode_ids(ids: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> str:
    data, ends = table
    begin = np.where(ids > 0, ends[ids - 1], 0)
    return data[spans(begin, ends[ids] - begin)].tobytes().decode("utf-8", "replace")


def _decode_ids(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(tokenizer_json)
        for batch in batches:
            texts = [
                decode_ids(ids.values.to_numpy(zero_copy_only=False), table) if ids.is_valid else ""
                for ids in batch["token_ids"]
            ]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return run


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encoded`` with a column decoded: the pieces of token_ids joined to text (null: empty)."""
    given = encoded.drop("decoded")
    return given.mapInArrow(
        _decode_ids(tokenizer_json), given.withColumn("decoded", F.lit(None).cast("string")).schema
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [x.values.to_numpy(zero_copy_only=False).astype("<u4") for x in batch["token_ids"]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(x.tobytes()).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(t.as_py().encode()).hexdigest() for t in batch["decoded"]],
            }
        )


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    tokenizer_json = tokenizer_file()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = _encode_texts(tokenizer_json, word_table(docs, tokenizer_json))
    decoded = _decode_ids(tokenizer_json)

    # One Python worker a core does all three steps.
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _digests(decoded(encoded(batches)))

    return docs.withColumn("__text", F.col("text")).drop("text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
