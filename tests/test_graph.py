import random

import pytest
from pyspark.sql import functions as F

from roadtally.operators import graph
from roadtally.operators.graph import (
    compute_ancestor_closure,
    find_connected_components,
    traverse_chains,
    find_cycle_nodes,
)
from tests.support import collect_sorted_rows, table


def trace_path(node, successors):
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = successors.get(node)
    return path


@pytest.fixture(scope="module")
def successors():
    """Build a 40-edge chain, a 13-node cycle with a tail, a self-loop, a dangling edge and a random subgraph."""
    rng = random.Random(3)
    edges = {node: node + 1 for node in range(40)} | {40: None}
    edges |= {100 + n: 100 + (n + 1) % 13 for n in range(13)} | {
        99: 105,
        200: 200,
        201: 999,
    }
    return edges | {node: rng.randrange(300, 360) for node in range(300, 360)}


@pytest.fixture(autouse=True, params=[0, graph.TASK_ROWS], ids=["as if large", "small"])
def task_rows(request, monkeypatch):
    monkeypatch.setattr(graph, "TASK_ROWS", request.param)


def test_ancestor_closure_matches_reference(successors):
    expected = [
        (node, ancestor, depth)
        for node in successors
        for depth, ancestor in enumerate(trace_path(node, successors))
    ]
    assert collect_sorted_rows(
        compute_ancestor_closure(table("node INT, parent INT", successors.items()))
    ) == sorted(expected)


def test_chain_traversal_matches_reference(successors):
    start_nodes = [3, 99, 200, 201, 300]
    edges = [
        (node, successor, node in start_nodes) for node, successor in successors.items()
    ]
    expected = {
        node for start in start_nodes for node in trace_path(start, successors)
    } & successors.keys()

    reachable_df = traverse_chains(
        table("id INT, successor INT, is_start BOOLEAN", edges), "id"
    )
    assert collect_sorted_rows(reachable_df, "id") == sorted(
        (node,) for node in expected
    )


def test_connected_components_match_reference():
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [(node, node + 1) for node in range(60)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(299, leaf) for leaf in range(200, 299)] + [(400, 400)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)

    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert collect_sorted_rows(
        find_connected_components(table("a INT, b INT", edges * 2))
    ) == sorted(expected)


def test_cycle_nodes_match_reference(successors):
    expected = [
        (node,)
        for node in sorted(successors)
        if node in trace_path(successors[node], successors)
    ]
    assert (
        collect_sorted_rows(
            find_cycle_nodes(table("node BIGINT, parent BIGINT", successors.items()))
        )
        == expected
    )


def test_finds_cycle_at_end_of_long_chain_without_transitive_closure(spark):
    """Materializing the full ancestor closure would produce five billion rows."""
    edges_df = spark.range(100_000).select(
        F.col("id").alias("node"), F.expr("if(id = 0, 2, id - 1) AS parent")
    )
    assert collect_sorted_rows(find_cycle_nodes(edges_df)) == [(0,), (1,), (2,)]
