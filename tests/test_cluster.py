"""Clustering: components against a small union-find, long chains, numbering, survivors."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from paperlink.operators import cluster


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def labels(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    return {r["node"]: r["cluster_id"] for r in cluster.connected_components(df).collect()}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(7)
    for _ in range(3):
        nodes = [f"n{i:03d}" for i in range(60)]
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
        assert labels(spark, edges) == union_find(edges)


def test_long_chain_and_hub(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(80)]
    hub = [("h", f"x{i:03d}") for i in range(200)]
    edges = chain[::-1] + hub + [("c040", "c040"), ("x005", "h")]
    got = labels(spark, edges)
    assert set(got.values()) == {"c000", "h"}
    assert got["c080"] == "c000" and got["x199"] == "h"


def test_block_star_edges_keep_components(spark):
    members = spark.createDataFrame(
        [("k1", "a:1"), ("k1", "b:1"), ("k1", "b:2"), ("k2", "b:2"), ("k2", "a:9"), ("k3", "a:5"), ("k3", "b:6")],
        "block_key string, node string",
    )
    got = {r["node"]: r["cluster_id"] for r in cluster.connected_components(cluster.block_star_edges(members)).collect()}
    assert got == {"a:1": "a:1", "b:1": "a:1", "b:2": "a:1", "a:9": "a:1", "a:5": "a:5", "b:6": "a:5"}


def test_number_consecutively(spark):
    df = spark.createDataFrame([(f"k{i:04d}",) for i in random.Random(3).sample(range(5000), 700)], "k string")
    got = cluster.number_consecutively(df, ["k"], "no", partitions=7).orderBy("k").collect()
    assert [r["no"] for r in got] == list(range(1, 701))


def test_choose_survivors_prefers_order_with_nulls_last(spark):
    rows = spark.createDataFrame(
        [("g", "b", "1", "long title"), ("g", "a", "2", None), ("g", "a", "3", "longer title"), ("h", "a", "4", None)],
        "grp string, source string, pid string, title string",
    )
    prio = [F.col("source"), -F.coalesce(F.length("title"), F.lit(0)), F.col("pid"), cluster.nulls_last(F.col("title"))]
    got = {r["grp"]: r["pid"] for r in cluster.choose_survivors(rows, "grp", prio, ["source", "pid", "title"]).collect()}
    assert got == {"g": "3", "h": "4"}


def first_fit_by_hand(edges):
    clusters = []
    for l, r in sorted(set(edges)):
        hit = [i for i, c in enumerate(clusters) if l in c or r in c]
        if hit:
            clusters[hit[0]].update((l, r))
        else:
            clusters.append({l, r})
    return {(i + 1, n) for i, c in enumerate(clusters) for n in c}


def first_fit(spark, edges, chunk_rows=1 << 20):
    df = spark.createDataFrame(edges, "src string, dst string")
    return {(r["cluster_no"], r["node"]) for r in cluster.first_fit_clusters(df, chunk_rows=chunk_rows).collect()}


def test_first_fit_example(spark):
    edges = [("L1", "R1"), ("L2", "R2"), ("L3", "R1"), ("L3", "R2")]
    assert first_fit(spark, edges) == {(1, "L1"), (1, "R1"), (1, "L3"), (1, "R2"), (2, "L2"), (2, "R2")}


def test_first_fit_random_against_sequential(spark):
    rng = random.Random(5)
    for chunk_rows in (4, 1 << 20):
        edges = [(f"L{rng.randint(0, 25):02d}", f"R{rng.randint(0, 25):02d}") for _ in range(90)]
        edges += [("L00", f"R{i:02d}") for i in range(30)]
        assert first_fit(spark, edges, chunk_rows) == first_fit_by_hand(edges)


@pytest.fixture
def written(monkeypatch):
    """The plans of all tables that clustering writes on its way."""
    plans, write = [], cluster.cut_lineage

    def noted(df):
        plans.append(df._jdf.queryExecution().toString())
        return write(df)

    monkeypatch.setattr(cluster, "cut_lineage", noted)
    return plans


def test_blocks_are_linked_without_sorting_their_members(spark, written):
    members = [(f"k{i % 7}", f"n{i % 40:02d}") for i in range(60)] + [("alone", "z"), (None, "n00"), ("k1", None)]
    frame = spark.createDataFrame(members, "block_key string, node string")
    got = {r.node: r.cluster_id for r in cluster.block_components(frame).collect()}
    assert got == {f"n{i:02d}": "n00" for i in range(40)} | {"z": "z"}
    assert written and not any("SortAggregate" in plan for plan in written)


def test_rounds_copy_no_rows(spark, written):
    edges = spark.createDataFrame([(0, i) for i in range(1, 50)] + [(60, 61), (61, 62)], "src long, dst long")
    got = {r.node: r.cluster_id for r in cluster.connected_components(edges).collect()}
    assert got == {i: 0 for i in range(50)} | {60: 60, 61: 60, 62: 60}
    assert written and not any("Generate" in plan for plan in written)
