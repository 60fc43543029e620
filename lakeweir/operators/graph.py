"""Algorithms on a directed graph stored as a DataFrame of distinct ``(src, dst)`` edges without self-loops.

Every algorithm runs to convergence with no depth limit and covers more hops per iteration as it goes, so a
chain of n nodes takes about log2(n) iterations. Each iteration is materialized to shared storage, which
truncates the query plan and lets the job survive executor loss, and is deleted once no later iteration reads
it. High-degree nodes are handled with aggregations and skew-safe joins.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.operators.joins import grid_join, lookup_join
from lakeweir.operators.projection import union_all
from lakeweir.sources.scratch import MaterializedResult, materialize, save

# Strides on a cycle would double indefinitely, so cap them above any real path length.
_MAX_STRIDE = 2**40
_LEFT = "src IS NULL AND parent IS NULL AND NOT is_source"


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, hops)`` for every pair of distinct nodes connected by a path.

    Uses path doubling: once all distances up to ``max_hops`` are known, a shortest path of up to twice that length
    is a known path of exactly ``max_hops`` hops followed by another known path. Each iteration writes only new pairs.
    """
    new_paths = save(edges.select("src", "dst", F.lit(1).alias("hops")))
    paths, max_hops = new_paths.rows, 1
    while True:
        prefixes = new_paths.where(f"hops = {max_hops}").select(
            "src", F.col("dst").alias("via")
        )
        suffixes = paths.selectExpr("src AS via", "dst", f"hops + {max_hops} AS hops")
        candidates = grid_join(prefixes, suffixes, "via").where("src <> dst")
        # Known pairs have fewer hops than any candidate, so one aggregation both minimizes hops and detects known pairs.
        pairs = (
            candidates.select(paths.columns)
            .unionByName(paths)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        new_paths = save(pairs.where(f"hops > {max_hops}"), longest=F.max("hops"))
        paths = paths.unionByName(new_paths.rows)
        max_hops = 2 * max_hops
        if new_paths.totals["longest"] != max_hops:
            return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every edge endpoint, using each component's minimum node as its ID.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They never increase the edge count and converge to one star per component,
    centered on its minimum node.
    """
    state = _materialize_edges(
        edges.selectExpr("greatest(src, dst) AS high", "least(src, dst) AS low")
    )
    steps = cycle((_large_star, _small_star))
    while state.totals["unsettled"]:
        previous_state = state
        state = _materialize_edges(next(steps)(state))
        previous_state.discard()
    return state.rows.where("low IS NULL").selectExpr(
        "high AS node", "coalesce(lowest, high) AS component"
    )


def _large_star(state: MaterializedResult) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(state, of_end="low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(state: MaterializedResult) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(state, of_end="high").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _with_min_neighbour(state: MaterializedResult, of_end: str) -> DataFrame:
    nodes = state.where("low IS NULL").select(F.col("high").alias(of_end), "lowest")
    return lookup_join(
        state.rows.where("low IS NOT NULL").select("high", "low"), nodes, [of_end]
    )


def _materialize_edges(edges: DataFrame) -> MaterializedResult:
    """Materialize the distinct edges and a summary row per node in a single shuffle.

    A summary row has a null ``low`` and holds the minimum of the node's smaller neighbours in ``lowest``.
    The graph has converged to stars once no node has two smaller neighbours, or both a smaller and a larger one.
    """
    messages = edges.selectExpr("""stack(3, high, low,  NULL, false,
                    high, NULL, low,  false,
                    low,  NULL, NULL, true) AS (high, low, below, has_higher)""")
    state = messages.groupBy("high", "low").agg(
        F.expr("min(below) AS lowest"),
        F.expr(
            "min(below) < max(below) OR count(below) > 0 AND any(has_higher) AS unsettled"
        ),
    )
    return save(state, unsettled=F.count_if("unsettled"))


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``(node, origin, hops)`` with the nearest origin of every node reachable from ``origins``.

    Ties are broken by the smallest origin. Each origin maps to itself at 0 hops.
    """
    labels = _propagate_labels(
        edges, origins, F.min, progress="NOT label <=> previous_label"
    )
    return labels.where("label IS NOT NULL").selectExpr(
        "node", "label.origin", "CAST(label.hops AS INT) AS hops"
    )


def longest_path_levels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(node, level)``, where the level is the length of the longest path ending at the node.

    The level is null for nodes on or downstream of a directed cycle. ``nodes`` must contain every edge endpoint.
    """
    labels = _propagate_labels(
        edges, nodes, F.max, progress="was_open AND parent IS NULL"
    )
    return labels.selectExpr(
        "node", "CASE WHEN parent IS NULL THEN CAST(label.hops AS INT) END AS level"
    )


def _propagate_labels(
    edges: DataFrame,
    seed_nodes: DataFrame,
    agg_func: Callable[[str], Column],
    progress: str,
) -> DataFrame:
    """Propagate ``(hops, origin)`` labels from ``seed_nodes`` until no node satisfies the ``progress`` predicate.

    In each iteration, every open edge sends its source's label with the edge's stride added to the hop count.
    The edge then closes if its source has no open incoming edge, since that label is final, or bypasses its
    source if there is exactly one (pointer jumping). Nodes with no open edges are removed from the state, so
    later iterations process less data.
    """
    seeds = seed_nodes.selectExpr(
        "node", "struct(0L AS hops, node AS origin) AS label", "true AS was_open"
    )
    seeds = seeds.withColumn("previous_label", F.when(F.lit(False), F.col("label")))
    messages = edges.selectExpr("src", "dst AS node", "1L AS stride", "NULL AS label")
    metrics = {
        "progress": F.count_if(F.expr(progress)),
        "open_edges": F.count("src"),
        "left": F.count_if(F.expr(_LEFT)),
    }
    state = save(_aggregate_messages(messages, seeds, agg_func), **metrics)
    results = []
    while state.totals["progress"] and state.totals["open_edges"]:
        if state.totals["left"]:
            results.append(materialize(state.rows.where(_LEFT)))
        active_nodes = state.rows.where(f"src IS NULL AND NOT ({_LEFT})")
        next_state = _aggregate_messages(
            _advance(state),
            active_nodes.selectExpr("node", "label", "label AS previous_label"),
            agg_func,
        )
        previous_state = state
        state = save(next_state, **metrics)
        previous_state.discard()
    return union_all([*results, state.rows.where("src IS NULL")])


def _advance(state: MaterializedResult) -> DataFrame:
    """Emit a message per open edge with its target ``node``, ``label`` and next ``src`` (null if the edge closed)."""
    source = F.struct("label", "parent", "last_parent", "stride").alias("source")
    sources = state.where("src IS NULL AND is_source").select(
        F.col("node").alias("src"), source
    )
    has_multiple_parents = "source.parent <> source.last_parent"
    open_edges = state.rows.where("src IS NOT NULL").select("src", "node", "stride")
    return lookup_join(open_edges, sources, ["src"]).selectExpr(
        f"IF({has_multiple_parents}, src, source.parent) AS src",
        "node",
        f"IF({has_multiple_parents}, stride, least(stride + source.stride, {_MAX_STRIDE})) AS stride",
        "IF(source.label IS NULL, NULL, struct(source.label.hops + stride AS hops, source.label.origin)) AS label",
    )


def _aggregate_messages(
    messages: DataFrame, node_labels: DataFrame, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Build the state in one shuffle: a row per open edge, and a summary row with a null ``src`` per node.

    Each message expands to three rows: the edge, an update for its target node, and a flag keeping its source active.
    """
    updates = messages.withColumn(
        "stride", F.expr("IF(src IS NULL, NULL, stride)")
    ).selectExpr(
        """stack(3, src,  node, stride, NULL,  NULL, NULL, NULL,
                    NULL, node, stride, label, src,  true, NULL,
                    NULL, src,  NULL,   NULL,  NULL, NULL, true
           ) AS (src, node, stride, label, parent, was_open, is_source)"""
    )
    return (
        updates.where("node IS NOT NULL")
        .unionByName(node_labels, allowMissingColumns=True)
        .groupBy("src", "node")
        .agg(
            *[
                agg_func(name).alias(name)
                for name in ("stride", "label", "previous_label")
            ],
            F.min("parent").alias("parent"),
            F.max("parent").alias("last_parent"),
            F.expr("count(was_open) > 0 AS was_open"),
            F.expr("count(is_source) > 0 AS is_source"),
        )
    )
