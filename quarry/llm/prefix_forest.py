"""Conversations as a forest of shared turns, ready for tree attention.

Conversations that begin with the same turns share them: every distinct run
of first turns is one node.  Nodes are laid out depth first in one long
sequence of tokens, so shared turns cost their tokens once.  Each node knows
the positions its tokens have within a conversation and the intervals of the
sequence that hold its ancestors, which are all that its tokens attend to
besides the node itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.running import with_running_totals
from quarry.llm.word_bpe import _tokenizer, decode_ids, pieces
from quarry.session import materialize

TURN, END = "<|turn|>", "<|end|>\n"
# Control strings of this and other common templates.  Inside a text they get
# a backslash after their first character, one more than they had.
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


class Forest(NamedTuple):
    """nodes: start, token_ids, position_ids, attends (start and end of its ancestors' intervals),
    loss_from and loss_to (places in token_ids to learn from).  places: conv_id, place (from 1)
    and the start of that turn's node."""

    nodes: DataFrame
    places: DataFrame


def _node_tokens(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_json)
        for batch in batches:
            rows = []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
                parts = [f"{TURN}{escape(role)}\n", escape(text), END]
                head, body, tail = (e.ids for e in tokenizer.encode_batch(parts, add_special_tokens=False))
                learned = len(body) if role == "assistant" else 0
                rows.append((head + body + tail, len(head), len(head) + learned))
            ids, begin, end = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "path": batch["path"],
                    "token_ids": pa.array(ids, pa.list_(pa.int32())),
                    "loss_from": pa.array(begin, pa.int32()),
                    "loss_to": pa.array(end, pa.int32()),
                }
            )

    return run


def prefix_forest(turns: DataFrame, tokenizer_json: str) -> Forest:
    """Lay out ``turns`` (conv_id, turn, role, text; a row for each turn).

    Null roles and texts are empty.  Turns of a conversation go by turn, nulls
    first, then role and text, so repeated rows are repeated turns.  A
    conversation has to fit into one row; any number of conversations may
    share a turn.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    talk = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = talk.rowsBetween(Window.unboundedPreceding, 0)
    own = F.md5(F.concat_ws("\n", F.length("role"), "role", "text").cast("binary"))
    # A node is named by the digest of its turns so far.  Sorted by the hashes
    # of these turns, a parent comes just before its descendants.
    rows = materialize(
        rows.withColumn("own", own)
        .withColumns(
            {
                "place": F.row_number().over(talk),
                "node": F.unhex(F.md5(F.array_join(F.collect_list("own").over(so_far), "").cast("binary"))),
                "path": F.collect_list(F.xxhash64("own")).over(so_far),
            }
        )
        .select("conv_id", "place", "node", "path", "role", "text")
    )
    distinct = rows.groupBy("node").agg(*(F.first(c).alias(c) for c in ("path", "role", "text")))
    encoded = materialize(
        distinct.mapInArrow(
            _node_tokens(tokenizer_json),
            "node binary, path array<long>, token_ids array<int>, loss_from int, loss_to int",
        )
    )
    # The layout needs the nodes' lengths only; their tokens join it at the end.
    sizes = encoded.select("node", "path", F.size("token_ids").cast("long").alias("tokens"))
    starts = with_running_totals(sizes, ["path", "node"], "tokens").select(
        "node", F.col("__before").alias("start"), (F.col("__before") + F.col("tokens")).alias("end")
    )
    placed = materialize(rows.select("conv_id", "place", "node").join(starts, "node"))
    # Ancestors that follow each other in the layout are one interval: it opens
    # at a gap, where the one before it closes.
    turn = Window.partitionBy("conv_id").orderBy("place")
    above = turn.rowsBetween(Window.unboundedPreceding, -1)
    seen = placed.withColumn("last_end", F.lag("end").over(turn)).withColumn(
        "gap", F.col("last_end").isNull() | (F.col("last_end") != F.col("start"))
    )
    seen = seen.select(
        "node",
        "start",
        F.coalesce(F.sum(F.col("end") - F.col("start")).over(above), F.lit(0)).alias("position"),
        F.collect_list(F.when(F.col("gap"), F.col("start"))).over(above).alias("opened"),
        F.collect_list(F.when(F.col("gap"), F.col("last_end"))).over(above).alias("closed"),
        "last_end",
    )
    closed = F.when(F.col("last_end").isNull(), F.col("closed")).otherwise(F.array_append("closed", F.col("last_end")))
    attends = F.zip_with("opened", closed, lambda a, b: F.struct(a.alias("start"), b.alias("end")))
    layout = seen.select("node", F.struct("start", "position", attends.alias("attends")).alias("at"))
    layout = materialize(layout.groupBy("node").agg(F.first("at").alias("at")).select("node", "at.*"))
    nodes = encoded.join(layout, "node").select(
        "start",
        "token_ids",
        F.sequence("position", F.col("position") + F.size("token_ids") - 1).alias("position_ids"),
        "attends",
        "loss_from",
        "loss_to",
    )
    return Forest(nodes, placed.select("conv_id", "place", "start"))


def _read_nodes(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(tokenizer_json)
        for batch in batches:
            rows = []
            for cell, begin, end in zip(batch["token_ids"], batch["loss_from"].to_pylist(), batch["loss_to"].to_pylist()):
                ids = cell.values.to_numpy(zero_copy_only=False).astype(np.int64)
                whole = decode_ids(ids, table)
                role, text = whole.removeprefix(TURN).removesuffix(END).split("\n", 1)
                rows.append((unescape(role), unescape(text), unescape(decode_ids(ids[begin:end], table)), len(whole)))
            role, text, learned, chars = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch(
                {
                    "start": batch["start"],
                    "role": pa.array(role, pa.string()),
                    "text": pa.array(text, pa.string()),
                    "learned": pa.array(learned, pa.string()),
                    "chars": pa.array(chars, pa.int64()),
                }
            )

    return run


def read_back(forest: Forest, tokenizer_json: str) -> DataFrame:
    """Conversations from their tokens: conv_id and turns (role, text, learned, chars), in order.

    ``learned`` is the part of a turn's text under the loss mask and ``chars``
    the length of the formatted turn.
    """
    turns = forest.nodes.select("start", "token_ids", "loss_from", "loss_to").mapInArrow(
        _read_nodes(tokenizer_json), "start long, role string, text string, learned string, chars long"
    )
    return (
        forest.places.join(turns, "start")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "role", "text", "learned", "chars"))).alias("turns"))
    )


def conversation_digests(turns: DataFrame, tokenizer_json: str) -> DataFrame:
    """Lengths and digests of all conversations, read back from the forest's tokens."""
    back = read_back(prefix_forest(turns, tokenizer_json), tokenizer_json)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("turns.learned", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.expr("aggregate(turns, 0L, (n, t) -> n + t.chars)").alias("formatted_chars"),
    )
