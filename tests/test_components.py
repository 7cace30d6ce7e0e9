from __future__ import annotations

import random

from cohortspark.operators.components import connected_components


def _brute_force(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is None or b is None:
            continue
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return sorted((x, find(x)) for x in parent)


def _components(spark, pairs):
    edges = spark.createDataFrame(pairs, "a long, b long")
    return sorted(tuple(r) for r in connected_components(edges, "a", "b").collect())


def test_random_graph_with_odd_edges(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    pairs += [(1000, 1000), (None, 4), (7, None), pairs[0], pairs[0][::-1], (-5, 3)]
    assert _components(spark, pairs) == _brute_force(pairs)


def test_long_chain_resolves(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    got = _components(spark, list(zip(order, order[1:])))
    assert got == [(i, 0) for i in range(1000)]


def test_no_edges(spark):
    assert _components(spark, []) == []
