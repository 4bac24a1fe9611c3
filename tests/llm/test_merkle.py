import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from quarry.llm.merkle import folded_root, merkle_manifest, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """Root and each leaf's (before, after) steps, built level by level."""
    below, steps = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for r, run in enumerate(runs):
            for i in range(len(run)):
                for leaf in below[r * fanout + i]:
                    steps[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
        below = [sum(below[i : i + fanout], []) for i in range(0, len(below), fanout)]
        nodes = [digest(*run) for run in runs]
    return nodes[0], steps


def expected(rows, fanout):
    groups = defaultdict(list)
    for group, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2])):
        groups[group].append((key, leaf))
    tops = {g: tree([leaf for _, leaf in members], fanout) for g, members in groups.items()}
    root, upper = tree([top for top, _ in tops.values()], fanout)
    return sorted(
        (str(g), str(key), leaf, tops[g][0], root, own + above)
        for (g, members), above in zip(groups.items(), upper)
        for (key, leaf), own in zip(members, tops[g][1])
    )


def found(manifest):
    return sorted(
        (str(r.part), str(r.id), r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in manifest.collect()
    )


def leaves(spark, rows):
    return spark.createDataFrame(rows, "part string, id long, leaf string")


def test_equals_a_tree_built_level_by_level(spark):
    sizes = {None: 3, "a": 1, "b": 2, "é": 17, "z": 40}
    rows = [(g, i if i else None, digest(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    # Repeated rows and keys have places of their own.
    rows += [("b", 1, digest("b", "1")), ("b", 1, "0" * 64)]
    for fanout in (2, 3):
        manifest = merkle_manifest(leaves(spark, rows[::-1]), "part", "id", fanout=fanout)
        assert found(manifest) == expected(rows, fanout)
        assert manifest.filter(folded_root("leaf") != F.col("root")).isEmpty()


def test_trees_higher_than_a_block(spark, monkeypatch):
    monkeypatch.setattr("quarry.llm.merkle.BLOCK", 4)
    rows = [("a", i, digest(str(i))) for i in range(70)] + [(str(g), 0, digest(str(g))) for g in range(9)]
    assert found(merkle_manifest(leaves(spark, rows), "part", "id")) == expected(rows, 2)


def test_a_changed_row_fails_its_proof(spark):
    rows = [(1, "a", 3), (2, None, 4), (3, "", None), (4, "ü", 5)]
    docs = spark.createDataFrame(rows, "id long, text string, size int")
    framed = {r.id: r.leaf for r in docs.select("id", row_digest(["id", "text", "size"]).alias("leaf")).collect()}
    assert framed == {
        1: digest("1:1", "1:a", "1:3"), 2: digest("1:2", "-", "1:4"), 3: digest("1:3", "0:", "-"), 4: digest("1:4", "2:ü", "1:5")
    }
    proven = merkle_manifest(docs.select("id", "size", row_digest(["id", "text", "size"]).alias("leaf")), "size", "id")
    changed = proven.withColumn("leaf", F.when(F.col("id") == 2, F.sha2(F.lit("x"), 256)).otherwise(F.col("leaf")))
    assert [r.id for r in changed.filter(folded_root("leaf") != F.col("root")).collect()] == [2]


def test_empty_table_and_columns_of_the_same_names(spark):
    assert merkle_manifest(leaves(spark, []), "part", "id").collect() == []
    one = leaves(spark, [("a", 1, "x")]).withColumns({"root": F.lit(1), "proof": F.lit(2)})
    row = merkle_manifest(one, "part", "id").first()
    assert (row.subroot, row.root, row.proof) == ("x", "x", [])
