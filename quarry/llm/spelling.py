"""Spelling variants: words of a collection that are one edit apart.

The vocabulary's minimal acceptor is composed with a transducer that makes
one edit, and with the acceptor again; every path through the composition
spells a pair of words one inserted, deleted or replaced letter apart.

One edit leaves a word's first or its second half as it is.  Words are
therefore grouped by either half: reading that half leads to one state of the
acceptor (of the reversed words' acceptor for second halves), and each such
initial state is a partition of its own, whose edits all lie further on.  A
task holds the words of one partition at a time.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = "A-Za-zÀ-ÿ"

Pairs = list[tuple[str, str]]


class Acceptor:
    """Minimal acceptors of sets of equally long words, with states in common.

    A state is known by its arcs, so states that accept the same endings are
    one.  State 0 accepts the empty word only.
    """

    def __init__(self):
        self.arcs: list[dict[str, int]] = [{}]
        self.known: dict[frozenset, int] = {}
        self.shared: dict[tuple[int, int], list[str]] = {(0, 0): [""]}
        self.replaced: dict[int, Pairs] = {0: []}
        self.inserted: dict[tuple[int, int], Pairs] = {}

    def state(self, words: list[str]) -> int:
        """The state that accepts exactly ``words``."""
        if not words[0]:
            return 0
        rest = defaultdict(list)
        for word in words:
            rest[word[0]].append(word[1:])
        arcs = {letter: self.state(endings) for letter, endings in rest.items()}
        found = self.known.setdefault(frozenset(arcs.items()), len(self.arcs))
        if found == len(self.arcs):
            self.arcs.append(arcs)
        return found

    def common(self, p: int, q: int) -> list[str]:
        """Words that both states accept: the composition after its edit."""
        if (p, q) not in self.shared:
            x, y = self.arcs[p], self.arcs[q]
            self.shared[p, q] = [c + end for c in x.keys() & y.keys() for end in self.common(x[c], y[c])]
        return self.shared[p, q]

    def replacements(self, p: int) -> Pairs:
        """Pairs of words accepted from ``p`` that differ in one letter, each pair once."""
        if p not in self.replaced:
            arcs = sorted(self.arcs[p].items())
            found = [(c + x, c + y) for c, q in arcs for x, y in self.replacements(q)]
            for i, (c, q) in enumerate(arcs):
                for d, r in arcs[:i]:
                    found += [(c + end, d + end) for end in self.common(q, r)]
            self.replaced[p] = found
        return self.replaced[p]

    def insertions(self, p: int, q: int) -> Pairs:
        """Pairs of a word accepted from ``p`` and one from ``q`` that has one letter more.

        A letter put into a run of itself counts at the run's end, so that every
        pair has one path.
        """
        if (p, q) not in self.inserted:
            x, y = self.arcs[p], self.arcs[q]
            found = [(c + a, c + b) for c in x.keys() & y.keys() for a, b in self.insertions(x[c], y[c])]
            for d, r in y.items():
                found += [(end, d + end) for end in self.common(p, r) if end[:1] != d]
            self.inserted[p, q] = found
        return self.inserted[p, q]


def one_edit_pairs(words: list[str], length: int) -> Pairs:
    """Pairs among ``words``, which have ``length`` letters or one more, that are one edit apart.

    The shorter word comes first.  Pairs of two longer words are left out.
    """
    short, long = [w for w in words if len(w) == length], [w for w in words if len(w) > length]
    if not short or len(words) < 2:
        return []
    begin = commonprefix(words)[:length]
    # Acceptors are as deep as the rest of a word, whatever its length.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * (length - len(begin)) + 1000))
    acceptor = Acceptor()
    start = acceptor.state([w[len(begin) :] for w in short])
    found = list(acceptor.replacements(start))
    if long:
        found += acceptor.insertions(start, acceptor.state([w[len(begin) :] for w in long]))
    return [(begin + x, begin + y) for x, y in found]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a partition: its near words found there, and the most frequent of them.

    Rows come sorted by partition: side (first or last half kept), length, half.
    """
    columns = ["side", "length", "half", "word", "n"]
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns)))
    out: list[tuple] = []

    def flush() -> pa.RecordBatch:
        word, n_near, form_n, form = zip(*out)
        out.clear()
        return pa.record_batch({"word": word, "n_near": n_near, "form_n": form_n, "form": form})

    for (side, length, half), members in groupby(rows, lambda row: row[:3]):
        counts = {word: n for *_, word, n in members}
        if len(counts) < 2:
            continue
        if side == "first":
            pairs = one_edit_pairs(list(counts), length)
        else:
            turned = one_edit_pairs([w[::-1] for w in counts], length)
            pairs = [(x[::-1], y[::-1]) for x, y in turned]
            # Those that also share the first half are found there.
            pairs = [(x, y) for x, y in pairs if x[: len(half)] != y[: len(half)]]
        near = defaultdict(list)
        for x, y in pairs:
            near[x].append((-counts[y], y))
            near[y].append((-counts[x], x))
        for word, found in near.items():
            n, form = min(found)
            out.append((word, len(found), -n, form))
        if len(out) > 50_000:
            yield flush()
    if out:
        yield flush()


def vocabulary(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Words of at least ``least_length`` letters and their number of occurrences n.

    A word is a whole run of Latin letters, with A to Z in lower case; other
    capitals stay as they are.  Null texts have no words.
    """
    runs = F.regexp_extract_all(F.col(text).cast("string"), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    # Counted as written first, so that only distinct runs are put in lower case.
    written = docs.select(F.explode(runs).alias("run")).groupBy("run").count()
    lower = F.translate("run", CAPITALS, CAPITALS.lower())
    return written.groupBy(lower.alias("word")).agg(F.sum("count").alias("n")).filter(F.col("n") >= least_count)


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to their ends; every round doubles the steps taken."""
    links = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not links.filter("moved").isEmpty():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(
            links.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            )
        )
    return links.select("word", "root")


def spelling_variants(words: DataFrame, ratio: float = 2) -> DataFrame:
    """Group ``words`` (word, n; each word once) into spellings of one form.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other.  Adds n_near (number of near words), form (the near word
    with the largest n, the first in code-point order among equals, if that n
    is at least ``ratio`` times the word's own, which must be above 1; else
    null), form_n (the form's n) and root (the last word reached from form to
    form; a word without form is its own root).  Null and empty words have no near
    words.
    """
    words = materialize(words.select("word", "n"))
    length = F.length("word")
    places = F.array(
        *(
            F.struct(F.lit(side).alias("side"), (length - less).alias("length"), half.alias("half"))
            for less in (0, 1)
            for side, half in (
                ("first", F.left("word", F.floor((length - less) / 2))),
                ("last", F.right("word", F.floor((length - less) / 2))),
            )
        )
    )
    partition = ["side", "length", "half"]
    dealt = words.select("word", "n", F.explode(places).alias("place")).select("place.*", "word", "n")
    near = (
        dealt.filter("length > 0")
        .repartition(*partition)
        .sortWithinPartitions(*partition)
        .mapInArrow(_near_words, "word string, n_near long, form_n long, form string")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    )
    followed = -F.col("best.less") >= ratio * F.col("n")
    found = materialize(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(followed, F.col("best.form")).alias("form"),
            F.when(followed, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
