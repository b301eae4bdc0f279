"""Check chain roots and connected components against Python reference implementations."""

import random
from itertools import pairwise

import pytest

from tallyweir.operators import graph
from tests.support import assert_rows, make_df

PARENT_LINK_SCHEMA = "node bigint, parent bigint"


def compute_reference_roots(parents):
    for start in parents:
        current, hops = start, 0
        while parents[current] in parents and hops <= len(parents):
            current, hops = parents[current], hops + 1
        reached_root = parents[current] not in parents
        yield (
            (start, current, parents[current], hops)
            if reached_root
            else (start, None, None, None)
        )


def compute_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [(node, min(components[node])) for node in nodes]


@pytest.mark.parametrize("end", [None, 99])
@pytest.mark.parametrize("length", [1, 4, 5, 24, 25, 26])
def test_chain_roots_with_varying_length_and_disjoint_cycle(spark, length, end):
    parents = dict(pairwise([*range(length), end])) | {-1: -2, -2: -1}
    assert_rows(
        graph.find_chain_roots(make_df(spark, PARENT_LINK_SCHEMA, parents.items())),
        compute_reference_roots(parents),
    )


def test_chain_roots_on_random_graph_with_hub_and_cycles(spark):
    rng = random.Random(3)
    parents = {
        n: rng.choice([7, rng.randrange(620), rng.randrange(620)]) for n in range(600)
    }
    parents |= {1000: 1000, 1001: 1000, 7: 615}
    assert_rows(
        graph.find_chain_roots(make_df(spark, PARENT_LINK_SCHEMA, parents.items())),
        compute_reference_roots(parents),
    )


def test_iteration_count_is_logarithmic_in_chain_length(spark, monkeypatch):
    calls = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda *args: calls.append(args) or original_materialize(*args),
    )
    roots = graph.find_chain_roots(
        spark.range(1, 10_001).selectExpr("id AS node", "id - 1 AS parent")
    )
    assert_rows(roots, [(node, 1, 0, node - 1) for node in range(1, 10_001)])
    assert len(calls) == 6


def shapes():
    rng, nodes = random.Random(5), range(-5, 400)
    return {
        "no edges": [],
        "only loops": [(3, 3)],
        "sorted path": list(pairwise(nodes)),
        "shuffled path": list(pairwise(rng.sample(nodes, 300))),
        "star around the largest": [(399, node) for node in nodes[::3]] * 2,
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(230)],
    }


@pytest.mark.parametrize("shape", shapes())
def test_connected_components(spark, shape):
    edges = shapes()[shape]
    result = graph.with_component(
        spark.range(-5, 400), "id", make_df(spark, PARENT_LINK_SCHEMA, edges), "group"
    )
    assert_rows(result, compute_reference_components(range(-5, 400), edges))
