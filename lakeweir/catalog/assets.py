"""The asset catalog: crawl ingestion, stale asset detection and the folder hierarchy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.clock import epoch_hour
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.merge import get_latest_per_key
from lakeweir.operators.ordered import with_next
from lakeweir.sources.files import escape_glob
from lakeweir.sources.lake import Lake
from lakeweir.sources.table import POSITION

# Sorting by these columns orders an asset's rows from oldest to newest.
CRAWL_ORDER_COLUMNS = ("crawled_at", "recipe")

_ENTRY_KEY_COLUMNS = ("recipe", "urn")
_DETAIL_COLUMNS = ("platform", "table_name", "description")


@dataclass(frozen=True)
class NamePatterns:
    """Case-insensitive regex patterns anchored at the start of a name. Deny takes precedence over allow."""

    allow: Sequence[str] = (".*",)
    deny: Sequence[str] = ()

    def passes(self, name: Column) -> Column:
        """Return whether a name is allowed and not denied, or null for a null name."""

        def matches_any(patterns: Sequence[str]) -> Column:
            return name.rlike(
                "|".join(rf"(?diu:\A(?:{pattern}))" for pattern in patterns) or "(?!)"
            )

        return matches_any(self.allow) & ~matches_any(self.deny)


@dataclass(frozen=True)
class PlatformFilter:
    """A platform's asset filter, with patterns for the database name and for ``database.table``."""

    databases: NamePatterns = NamePatterns()
    tables: NamePatterns = NamePatterns()


def filter_assets(
    crawls: DataFrame, filters: Mapping[str, PlatformFilter]
) -> DataFrame:
    """Keep the rows that pass their platform's filter. Platforms without a filter always pass."""
    qualified_name = F.concat("database_name", F.lit("."), "table_name")
    for platform, rules in filters.items():
        is_allowed = rules.databases.passes(
            F.col("database_name")
        ) & rules.tables.passes(qualified_name)
        crawls = crawls.where((F.col("platform") != platform) | is_allowed)
    return crawls


def get_latest_assets(crawls: DataFrame, *columns: str) -> DataFrame:
    """Return ``urn`` and the given columns from the latest row for each asset."""
    required_columns = dict.fromkeys(("urn", *CRAWL_ORDER_COLUMNS, *columns))
    return get_latest_per_key(
        crawls.select(*required_columns), ["urn"], CRAWL_ORDER_COLUMNS
    ).select("urn", *columns)


class AssetCatalog:
    """The persisted catalog, with one entry per recipe and asset. Removed assets are only soft-deleted."""

    def __init__(self, lake: Lake, filters: Mapping[str, PlatformFilter]) -> None:
        self.filters = filters
        self.entries = lake.table("catalog.assets")
        self._recipes = lake.table("catalog.recipes")

    def ingest(self, crawls: DataFrame) -> None:
        """Upsert crawl results, writing only changed entries. Ingestion is idempotent and order-independent.

        An entry is marked ``removed`` while its recipe has a later crawl, even if that crawl is entirely filtered out.
        """
        last_crawls = crawls.groupBy("recipe").agg(
            F.max("crawled_at").alias("last_crawl")
        )
        self._recipes.merge(
            last_crawls.withColumn(POSITION, F.col("last_crawl")), ["recipe"]
        )

        entry_expr = (
            f"struct({', '.join(_DETAIL_COLUMNS)}, first_seen, last_seen, removed)"
        )
        records = filter_assets(crawls, self.filters).selectExpr(
            *_ENTRY_KEY_COLUMNS,
            *_DETAIL_COLUMNS,
            "crawled_at AS first_seen",
            "crawled_at AS last_seen",
            "boolean(NULL) AS removed",
        )
        if self.entries.exists():
            records = records.unionByName(
                lookup_join(
                    self.entries.read(), last_crawls.select("recipe"), ["recipe"]
                )
            )
        aggregated = records.groupBy(*_ENTRY_KEY_COLUMNS).agg(
            F.max_by(F.struct(*_DETAIL_COLUMNS), "last_seen").alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.expr(f"max({entry_expr}) FILTER (WHERE removed IS NOT NULL) AS stored"),
        )
        flagged = lookup_join(aggregated, self._recipes.read(), ["recipe"]).selectExpr(
            *_ENTRY_KEY_COLUMNS,
            "latest.*",
            "first_seen",
            "last_seen",
            "last_crawl > last_seen AS removed",
            "stored",
        )
        self.entries.merge(
            flagged.where(f"NOT stored <=> {entry_expr}").drop("stored"),
            _ENTRY_KEY_COLUMNS,
        )


def find_stale_assets(crawls: DataFrame) -> DataFrame:
    """Return every asset removal between consecutive crawls of a recipe, and when the asset reappeared, if it did."""

    def with_next_crawl_time(keys: Sequence[str], output_column: str) -> DataFrame:
        crawl_times = crawls.select(*keys, "crawled_at").distinct()
        intervals = with_next(
            crawl_times, keys, ["crawled_at"], epoch_hour("crawled_at"), ["crawled_at"]
        )
        return intervals.selectExpr(
            *keys, "crawled_at AS last_seen", f"next.crawled_at AS {output_column}"
        )

    asset_intervals = with_next_crawl_time(_ENTRY_KEY_COLUMNS, "returned_at")
    joined = lookup_join(
        asset_intervals,
        with_next_crawl_time(["recipe"], "removed_at"),
        ["recipe", "last_seen"],
    )
    removals = joined.where("removed_at IS NOT NULL AND NOT removed_at <=> returned_at")
    return removals.select(
        *_ENTRY_KEY_COLUMNS, "removed_at", "last_seen", "returned_at"
    )


def count_assets_by_folder(
    assets: DataFrame, path_column: str = "browse_path", separator: str = "/"
) -> DataFrame:
    """Count the assets in and below every folder of the browse tree. Empty path segments are ignored."""

    def path_prefix(depth: Column) -> Column:
        return F.concat(
            F.lit(separator), F.array_join(F.slice("pieces", 1, depth), separator)
        )

    segments = F.array_remove(F.split(path_column, rf"\Q{separator}\E"), "")
    paths = assets.groupBy(segments.alias("pieces")).agg(
        F.count("*").alias("path_assets")
    )
    depth = F.col("place") + 1
    prefixes = paths.select("*", F.posexplode("pieces").alias("place", "piece")).select(
        path_prefix(depth).alias("folder"),
        depth.alias("depth"),
        F.when(depth > 1, path_prefix(depth - 1)).alias("parent"),
        F.get("pieces", depth).alias("subfolder"),
        "path_assets",
    )
    return prefixes.groupBy("folder", "depth", "parent").agg(
        F.expr("sum(path_assets) AS assets"),
        F.expr("sum(IF(subfolder IS NULL, path_assets, 0)) AS direct_assets"),
        F.expr("count(DISTINCT subfolder) AS subfolders"),
    )


def profile_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Return a Parquet table's row count, column count and size in bytes. Reads only footers and the file listing."""
    df = spark.read.parquet(escape_glob(location))
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(escape_glob(location))
    )
    metrics = df.selectExpr("1 AS is_row", "0L AS length").unionByName(
        files.selectExpr("0 AS is_row", "length")
    )
    return metrics.select(
        F.lit(name).alias("table_name"),
        F.expr("coalesce(sum(is_row), 0) AS row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.expr("coalesce(sum(length), 0) AS size_bytes"),
    )
