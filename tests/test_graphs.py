import random

import pytest

from shredline.operators.chains import RepeatingLink, rank_chains
from shredline.operators.components import connected_components


def test_rank_chains_matches_a_walk(spark):
    random.seed(7)
    rows = []
    expected = {}
    for chain in range(3):
        n = [1, 5, 37][chain]
        urls = [f"u{chain}-{i}" for i in range(n)]
        random.shuffle(urls)
        for i, u in enumerate(urls):
            nxt = urls[i + 1] if i + 1 < n else None
            rows.append((chain, u, nxt, i == 0))
            expected[(chain, u)] = i + 1
    # a request nobody links to is not part of the walk
    rows.append((0, "orphan", None, False))
    df = spark.createDataFrame(rows, "chain long, url string, next_url string, is_start boolean")
    got = {(r.chain, r.url): r.step for r in rank_chains(df, ["chain"]).collect()}
    assert got == expected


def test_rank_chains_detects_repeating_link(spark):
    rows = [(0, "a", "b", True), (0, "b", "c", False), (0, "c", "b", False)]
    df = spark.createDataFrame(rows, "chain long, url string, next_url string, is_start boolean")
    with pytest.raises(RepeatingLink):
        rank_chains(df, ["chain"]).collect()


def brute_components(edges, nodes):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("a", a)), find(("b", b))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for a in nodes:
        groups.setdefault(find(("a", a)), []).append(a)
    return {a: min(g) for g in groups.values() for a in g}


def test_components_match_union_find(spark):
    random.seed(3)
    nodes = [f"c{i:03d}" for i in range(60)]
    edges = [(random.choice(nodes), f"card{random.randrange(40)}") for _ in range(70)]
    # one card shared by many customers
    edges += [(n, "hot") for n in nodes[:15]]
    e = spark.createDataFrame(edges, "a string, b string")
    n = spark.createDataFrame([(x,) for x in nodes], "a string")
    got = {r.a: r.group_id for r in connected_components(spark, n, e).collect()}
    assert got == brute_components(edges, nodes)
