"""Asset lineage: downstream dependencies, impact analysis for removed assets, and build order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.catalog.assets import CRAWL_ORDER_COLUMNS, get_latest_assets
from lakeweir.operators import graph
from lakeweir.operators.joins import lookup_join
from lakeweir.sources.scratch import materialize, save


def build_upstream_edges(assets: DataFrame) -> DataFrame:
    """Return a ``(src, dst)`` edge to each asset from each of its distinct ``upstreams``, excluding self-loops."""
    return assets.selectExpr(
        "explode(array_distinct(upstreams)) AS src", "urn AS dst"
    ).where("src <> dst")


def compute_transitive_closure(crawls: DataFrame) -> DataFrame:
    """Pair every asset with its direct and transitive downstream assets, with the shortest distance in ``hops``."""
    paths = graph.shortest_paths(
        build_upstream_edges(get_latest_assets(crawls, "upstreams"))
    )
    return paths.selectExpr("src AS upstream_urn", "dst AS downstream_urn", "hops")


def find_connected_components(crawls: DataFrame) -> DataFrame:
    """Find the weakly connected components of the lineage graph, including upstreams that were never crawled."""
    assets = materialize(get_latest_assets(crawls, "upstreams"))
    connected = graph.connected_components(
        build_upstream_edges(assets)
    ).withColumnRenamed("node", "urn")
    sizes = connected.groupBy("component").agg(F.count("*").alias("component_size"))
    isolated = assets.join(connected, "urn", "left_anti").selectExpr(
        "urn", "urn AS component", "1L AS component_size"
    )
    return isolated.unionByName(lookup_join(connected, sizes, ["component"]))


def compute_build_levels(crawls: DataFrame) -> DataFrame:
    """Compute topological levels over crawled assets only. Assets in or downstream of a cycle are ``blocked``."""
    assets = save(get_latest_assets(crawls, "upstreams"))
    edges = lookup_join(
        build_upstream_edges(assets.rows),
        assets.select(F.col("urn").alias("src")),
        ["src"],
    )
    levels = graph.longest_path_levels(edges, assets.rows.selectExpr("urn AS node"))
    in_degrees = edges.groupBy(F.col("dst").alias("node")).agg(
        F.count("*").alias("edges")
    )
    return levels.join(in_degrees, "node", "left").selectExpr(
        "node AS urn",
        "CAST(coalesce(edges, 0) AS INT) AS direct_upstreams",
        "level IS NULL AS blocked",
        "level AS build_level",
    )


def find_impacted_assets(crawls: DataFrame) -> DataFrame:
    """Find live assets downstream of a removed asset, each with its nearest removed upstream.

    An asset is live if it appears in the latest crawl of any recipe.
    """
    last_crawls = crawls.groupBy("recipe").agg(F.max("crawled_at").alias("last_crawl"))
    records = lookup_join(
        crawls.select("urn", *CRAWL_ORDER_COLUMNS, "platform", "upstreams"),
        last_crawls,
        ["recipe"],
    )
    asset_states = records.groupBy("urn").agg(
        F.max_by(
            F.struct("platform", "upstreams"), F.struct(*CRAWL_ORDER_COLUMNS)
        ).alias("newest"),
        F.expr("any(crawled_at = last_crawl) AS live"),
    )
    assets = materialize(asset_states.select("urn", "newest.*", "live"))
    origins = graph.nearest_origins(
        build_upstream_edges(assets), assets.where("NOT live").selectExpr("urn AS node")
    )
    impacted = assets.where("live").join(
        origins.withColumnRenamed("node", "urn"), "urn"
    )
    return impacted.selectExpr("urn", "platform", "origin AS removed_urn", "hops")
