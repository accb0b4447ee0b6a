"""Connected components against a brute-force union-find."""

# All pages, bodies, names, paths and ids in this file are made up for the test;
# some bodies are deliberately corrupted (byte-order marks, truncated JSON).

import random

import pytest

from dayloom.operators.graph import _large_star, connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(rng.randint(20, 120))]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(rng.randint(10, 150))]
    # a long chain and a hub, the slow cases for label propagation
    edges += [(nodes[i], nodes[i + 1]) for i in range(0, min(40, len(nodes) - 1))]
    edges += [(nodes[-1], n) for n in nodes[-15:]]
    got = connected_components(
        spark,
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == union_find(nodes, edges)


def test_isolated_nodes_and_self_loops(spark):
    got = connected_components(
        spark,
        spark.createDataFrame([("a",), ("b",), ("c",)], "node string"),
        spark.createDataFrame([("b", "b")], "src string, dst string"),
    )
    assert sorted(tuple(r) for r in got.collect()) == [("a", "a"), ("b", "b"), ("c", "c")]


def test_edges_of_a_hub_are_split_over_tasks(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        star = spark.range(1, 60000, numPartitions=8).selectExpr("id src", "0L dst")
        linked = _large_star(star)
        assert {r["dst"] for r in linked.collect()} == {0}
        assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in small:
            spark.conf.unset(name)
