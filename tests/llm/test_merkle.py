"""The manifest against a plain recursive reading of the tree, on small made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shredline.llm.merkle import folded_root, inclusion_proofs, path_digest, row_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def digest(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, fanout):
    """Root and, for each node, the digests beside its way up."""
    above, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, at in enumerate(above):
            run = nodes[at - at % fanout:][:fanout]
            paths[i] += run[:at % fanout] + run[at % fanout + 1:]
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        above = [at // fanout for at in above]
    return nodes[0], paths


def expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([d for *_, d in sorted(groups[g])], fanout) for g in names}
    root, upper = climb([trees[g][0] for g in names], fanout)
    return root, sorted(
        (d, trees[g][0], sha(*path, *upper[i]))
        for i, g in enumerate(names) for (*_, d), path in zip(sorted(groups[g]), trees[g][1], strict=True))


@pytest.mark.parametrize(("fanout", "levels"), [(8, 4), (2, 1), (3, 1), (2, 2)])
def test_proofs_equal_a_plain_tree(spark, fanout, levels):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["en", "en", "en", "de", "zß", None]), rnd.choice(["a", "Ä|", "", None])) for i in range(75)]
    rows += [(7, "en", "twice"), (7, "en", "twice"), (None, "en", "x"), (80, "alone", "y"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, root string").repartition(5)
    got = inclusion_proofs(docs, ["doc_id", "lang", "root"], fanout=fanout, block_levels=levels).select(
        "*", path_digest(F.col("path")).alias("beside"), folded_root(F.col("leaf"), F.col("path")).alias("folded"),
        folded_root(F.sha2(F.lit("changed"), 256), F.col("path")).alias("changed")).collect()
    root, leaves = expected(rows, fanout)
    assert sorted((r.leaf, r.subroot, r.beside) for r in got) == leaves
    assert {r.root for r in got} == {r.folded for r in got} == {root}
    assert root not in {r.changed for r in got}


def test_small_tables(spark):
    schema = "doc_id long, lang string, text string"
    assert inclusion_proofs(spark.createDataFrame([], schema), ["doc_id", "text"]).count() == 0
    one = inclusion_proofs(spark.createDataFrame([(1, None, None)], schema), ["doc_id", "text"]).first()
    assert one.leaf == one.subroot == one.root == sha("1:1", "-") and one.path == []


def test_digest_tells_values_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, ""), ("", None), ("-", "")], "a string, b string")
    assert rows.select(row_digest(F.col("a"), F.col("b"))).distinct().count() == 5
