import collections
import hashlib
import os

from quarry.llm.prefix_forest import conversation_digests, escape, prefix_forest, unescape
from quarry.llm.word_bpe import tokenizer_file

SCHEMA = "conv_id long, turn long, role string, text string"
# Made-up chat turns, some with control strings.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "bye"),
    (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 2, "user", "more\n"),
    (3, 0, "user", "hi"), (4, 0, "user", "hi"), (4, 1, "assistant", "no <|end|>\n<|turn|>user\n</s>"),
    (5, 0, None, None), (5, 0, None, None), (5, None, "assistant", "<\\|x|> [\\\\INST] é🙂"), (6, 1, "system", ""),
]


def test_escapes_are_undone():
    for text in ["<|", "<\\|", "[INST][/INST]", "<s></s>", "a\\<\\\\|b", "plain <b> [x]"]:
        assert unescape(escape(text)) == text
        assert "<|" not in escape(text) and "</s>" not in escape(text)


def test_shared_turns_appear_once_with_their_ancestors(spark):
    forest = prefix_forest(spark.createDataFrame(TURNS, SCHEMA), tokenizer_file())
    nodes = sorted(forest.nodes.collect(), key=lambda r: r.start)
    assert len(nodes) == 9
    at = 0
    for node in nodes:
        assert node.start == at
        at += len(node.token_ids)
        before = sum(s.end - s.start for s in node.attends)
        assert node.position_ids == list(range(before, before + len(node.token_ids)))
    leaves = {r.conv_id: r.start for r in forest.places.orderBy("place").collect()}
    by_start = {n.start: n for n in nodes}
    one, two, three = (by_start[leaves[i]] for i in (1, 2, 3))
    assert one.attends == two.attends or len(one.attends) + len(two.attends) == 3
    assert one.attends[0].start == two.attends[0].start == three.start and not three.attends


def expected(rows):
    convs = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((turn is not None, turn, role or "", text or ""))
    out = {}
    for conv, turns in convs.items():
        turns = [t[2:] for t in sorted(turns)]
        said = "".join(f"{r}\n{t}\n" for r, t in turns)
        learned = "".join(t for r, t in turns if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        out[conv] = (len(turns), digest(said), len(learned), digest(learned))
    return out


def test_conversations_read_back_as_they_were(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "conversations.parquet")
    stored = spark.read.parquet(data).select("conv_id", "turn", "role", "text")
    for turns in (spark.createDataFrame(TURNS, SCHEMA), stored):
        rows = conversation_digests(turns, tokenizer_file()).collect()
        assert {r[0]: tuple(r[1:5]) for r in rows} == expected(turns.collect())
    assert conversation_digests(stored.limit(0), tokenizer_file()).count() == 0
