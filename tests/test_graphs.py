"""Test the graph operators against pure-Python reference implementations."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from gridtarn.operators.graphs import find_roots, connected_components, subtree_totals
from gridtarn.reports.lineage import shared_input_groups
from tests.support import to_multiset, frame

_rng = random.Random(11)

PARENTS = {
    "nothing": {},
    "only roots": {1: None, 2: 99},
    "a long chain and a star": {n: n - 1 for n in range(300)}
    | {n: 5 for n in range(1000, 1200)},
    "cycles": (
        {0: 0, 1: 1, 2: 1}
        | {10 + n: 10 + (n + 1) % 2 for n in range(2)}
        | {100 + n: 100 + (n + 1) % 64 for n in range(64)}
        | {200 + n: 200 + (n - 1) % 37 for n in range(37)}
        | {n: n - 1 for n in range(237, 260)}
    ),
    "random": {
        n: _rng.choice([None, *_rng.sample(range(220), 30)]) for n in range(200)
    },
}


def find_ancestors(parents, node):
    """Return a node's ancestors, nearest first, and whether the traversal reached a cycle."""
    visited = [node]
    while parents[visited[-1]] in parents:
        if parents[visited[-1]] in visited:
            return visited[1:], True
        visited.append(parents[visited[-1]])
    return visited[1:], False


def reference_components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = []
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours.pop(node)
            } - component
        components.append(frozenset(component))
    return set(components)


@pytest.mark.parametrize("shape", PARENTS)
def test_find_roots(spark, shape):
    parents, expected = PARENTS[shape], []
    for node in parents:
        ancestors, has_cycle = find_ancestors(parents, node)
        expected.append(
            (node, None, None)
            if has_cycle
            else (node, [node, *ancestors][-1], len(ancestors))
        )
    assert to_multiset(
        find_roots(frame(spark, "node bigint, parent bigint", parents.items()))
    ) == to_multiset(expected)


@pytest.mark.parametrize("shape", PARENTS)
def test_subtree_totals(spark, shape):
    parents = PARENTS[shape]
    descendant_weights = defaultdict(list)
    weights = {node: 2**54 + node for node in parents}
    for node in parents:
        for ancestor in find_ancestors(parents, node)[0]:
            descendant_weights[ancestor].append(weights[node])
    expected = [
        (node, len(values), weights[node], weights[node] + sum(values))
        for node, values in descendant_weights.items()
    ]
    edges_df = frame(
        spark,
        "node bigint, parent bigint, weight bigint",
        [(n, parents[n], weights[n]) for n in parents],
    )
    assert to_multiset(subtree_totals(edges_df)) == to_multiset(expected)


@pytest.mark.parametrize("shape", PARENTS)
def test_connected_components(spark, shape):
    edges = [
        (node, parent) for node, parent in PARENTS[shape].items() if parent is not None
    ]
    actual = defaultdict(list)
    for node, label in connected_components(
        frame(spark, "node bigint, other bigint", edges)
    ).collect():
        actual[label].append(node)
    assert all(label in nodes for label, nodes in actual.items())
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(component)
        for component in reference_components(edges)
        if len(component) > 1
    )


def test_shared_input_groups(spark, extract):
    rows = pq.read_table(
        f"{extract}/mon_jdls_parsed.parquet", columns=["job_id", "input_files"]
    ).to_pylist()
    edges = [(row["job_id"], row["job_id"]) for row in rows]
    edges += [
        (row["job_id"], file)
        for row in rows
        for file in row["input_files"] or []
        if file is not None
    ]
    expected = []
    for component in reference_components(edges):
        job_ids = sorted(node for node in component if isinstance(node, int))
        expected += [
            (job_id, job_ids[0], len(job_ids), len(component) - len(job_ids))
            for job_id in job_ids
        ]
    assert to_multiset(shared_input_groups(spark, extract)) == to_multiset(expected)
