"""Test graph traversals against pure Python reference implementations on chains, cycles, hubs and random graphs."""

import random
from collections import defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path

import pytest

from lakeweir.operators import graph
from lakeweir.sources.scratch import create_literal_df, new_folder
from tests.support.frames import assert_rows


def generate_edges():
    rng = random.Random(11)
    chain = rng.sample(range(70), 70)
    cycle = [*range(100, 113), 100]
    edges = {
        *pairwise(chain),
        *pairwise(cycle),
        (105, 120),
        (120, 121),
        (130, 100),
        (140, 141),
        (141, 140),
    }
    edges |= {(200, spoke) for spoke in range(201, 240)} | {(201, 202), (202, 203)}
    edges |= {(a, b) for a in range(300, 306) for b in range(a + 1, 306)}
    edges |= {(rng.randrange(400, 470), rng.randrange(400, 470)) for _ in range(85)}
    return [(f"n{src}", f"n{dst}") for src, dst in sorted(edges) if src != dst]


@pytest.fixture(
    params=[generate_edges(), [("b", "a")], []], ids=["tangle", "one edge", "no edges"]
)
def edges(request):
    return request.param


def create_edges_df(spark, edges):
    return create_literal_df(spark, edges, "src string, dst string")


def get_nodes(edges):
    return sorted({node for edge in edges for node in edge})


def compute_shortest_distances(edges, start):
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier, hops = {
            dst for src in frontier for dst in successors[src]
        } - distances.keys(), hops + 1
    return distances


def test_shortest_paths(spark, edges):
    expected = [
        (src, dst, hops)
        for src in get_nodes(edges)
        for dst, hops in compute_shortest_distances(edges, src).items()
        if hops
    ]
    assert_rows(graph.shortest_paths(create_edges_df(spark, edges)), expected)


def test_connected_components(spark, edges):
    undirected_edges = edges + [edge[::-1] for edge in edges]
    expected = [
        (node, min(compute_shortest_distances(undirected_edges, node)))
        for node in get_nodes(edges)
    ]
    assert_rows(graph.connected_components(create_edges_df(spark, edges)), expected)


def test_nearest_origins(spark, edges):
    origins = [*get_nodes(edges)[::23], "alone"]
    candidates_by_node = defaultdict(list)
    for origin in origins:
        for node, hops in compute_shortest_distances(edges, origin).items():
            candidates_by_node[node].append((hops, origin))
    result_df = graph.nearest_origins(
        create_edges_df(spark, edges),
        create_literal_df(spark, zip(origins), "node string"),
    )
    assert_rows(
        result_df,
        [
            (node, *reversed(min(candidates)))
            for node, candidates in candidates_by_node.items()
        ],
    )


def test_longest_path_levels(spark, edges):
    reachable_from_cycle = {
        node
        for src, dst in edges
        if src in compute_shortest_distances(edges, dst)
        for node in compute_shortest_distances(edges, src)
    }

    @cache
    def compute_level(node):
        return max(
            (compute_level(src) + 1 for src, dst in edges if dst == node), default=0
        )

    nodes = [*get_nodes(edges), "alone"]
    result_df = graph.longest_path_levels(
        create_edges_df(spark, edges),
        create_literal_df(spark, zip(nodes), "node string"),
    )
    assert_rows(
        result_df,
        [
            (node, None if node in reachable_from_cycle else compute_level(node))
            for node in nodes
        ],
    )


def test_traversal_deletes_intermediate_scratch_dirs(spark):
    def list_scratch_dirs():
        return set(Path(new_folder(spark, "any")).parent.glob("*"))

    chain_df = spark.range(40).selectExpr("id AS src", "id + 1 AS dst")
    initial_dirs = list_scratch_dirs()
    levels_df = graph.longest_path_levels(chain_df, spark.range(41).toDF("node"))
    assert {Path(path).parent.name for path in levels_df.inputFiles()} == {
        path.name for path in list_scratch_dirs() - initial_dirs
    }
