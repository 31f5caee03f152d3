"""Tests comparing the graph algorithms with a pure-Python breadth-first search."""

import random
from collections import defaultdict

import pytest

from cartorio.operators import joins
from cartorio.operators.graph import connected_components, find_reachable_sinks
from cartorio.operators.overlaps import count_overlaps
from cartorio.sources.tables import literal_table
from tests.support.compare import assert_rows


def _sample_graphs() -> dict[str, list[tuple[int, int]]]:
    """Return one edge list per snapshot. Node IDs intentionally overlap across snapshots."""
    rng = random.Random(5)
    chain_nodes = rng.sample(range(1, 10_000), 300)
    return {
        "long chain": list(zip(chain_nodes, chain_nodes[1:])),
        "ring with a tail": [(node, (node + 1) % 7) for node in range(7)]
        + [(20, 3), (21, 20)],
        "ring with a way out": [(1, 2), (2, 3), (3, 1), (3, 4), (5, 1), (5, 1)],
        "hub": [(node, 1) for node in range(10, 400)] + [(1, 2), (1, 3)],
        "long and short way": [
            (1, 2),
            (2, 3),
            (3, 4),
            (4, 5),
            (5, 9),
            (1, 6),
            (6, 7),
            (6, 9),
            (0, 1),
            (0, 8),
        ],
        "random": [
            edge
            for _ in range(150)
            if len(set(edge := (rng.randrange(150), rng.randrange(150)))) == 2
        ],
    }


def _distances(edges, start):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            target for node in frontier for target in adjacency[node]
        } - distances.keys(), depth + 1
    return distances


@pytest.fixture(params=["plain", "salted"])
def links(request, spark, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(joins, "SALTING_FLOOR_BYTES", 0)
        monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)
    rows = [
        (snapshot, *edge)
        for snapshot, edges in _sample_graphs().items()
        for edge in edges
    ]
    return literal_table(spark, rows, "snapshot string, source bigint, target bigint")


def test_connected_components(links):
    expected = []
    for snapshot, edges in _sample_graphs().items():
        undirected_edges = edges + [(target, source) for source, target in edges]
        for node in {source for source, _ in undirected_edges}:
            component = _distances(undirected_edges, node)
            expected.append((snapshot, node, min(component), len(component)))
    assert_rows(connected_components(links), expected)


def test_find_reachable_sinks(links):
    expected = []
    for snapshot, edges in _sample_graphs().items():
        sources = {source for source, _ in edges}
        for node in sources:
            distances = _distances(edges, node)
            expected += [
                (snapshot, node, sink, distances[sink])
                for sink in distances.keys() - sources
            ]
    assert_rows(find_reachable_sinks(links), expected)


def test_overlap_counts_are_exact_for_low_and_high_degree_holders(links):
    expected = []
    for snapshot, edges in _sample_graphs().items():
        item_sets = {
            holder: {item for other, item in edges if other == holder}
            for holder, _ in edges
        }
        for holder, items in item_sets.items():
            overlaps = [
                items & other_items
                for other, other_items in item_sets.items()
                if other != holder and items & other_items
            ]
            expected.append(
                (
                    snapshot,
                    holder,
                    len(items),
                    len(set().union(*overlaps)),
                    len(overlaps),
                )
            )
    assert_rows(
        count_overlaps(links.toDF("snapshot", "holder", "item"), max_narrow_items=2),
        expected,
    )


def test_counts_hot_key_overlaps_without_enumerating_pairs(spark):
    holders_df = spark.range(200_000).selectExpr(
        "'m' AS snapshot", "id AS holder", "explode(array(-1, id % 2)) AS item"
    )
    assert_rows(count_overlaps(holders_df).select("related").distinct(), [(199_999,)])
