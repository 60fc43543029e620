"""Commands that update the lake's telemetry and catalog tables from a directory of raw datasets."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakeweir.catalog import grams
from lakeweir.catalog.assets import AssetCatalog, NamePatterns, PlatformFilter
from lakeweir.cli import options
from lakeweir.cli.options import Command, add_setting, open_lake
from lakeweir.sources.datasets import read_dataset, stream_dataset
from lakeweir.streaming.alerts import AlertWatcher
from lakeweir.streaming.gram_index import NgramIndexer
from lakeweir.streaming.graphite import GraphiteExporter
from lakeweir.streaming.runner import BatchHandler, run_batches
from lakeweir.streaming.topics import TopicCounter
from lakeweir.streaming.yarn import AppTracker, YarnExporter
from lakeweir.telemetry import alerts, graphite, jmx, jmx_rule_sets, rule_files


def _add_batch_options(parser: ArgumentParser) -> None:
    options.add_data_dir_option(parser)
    options.add_lake_options(parser)


def _add_stream_options(parser: ArgumentParser) -> None:
    _add_batch_options(parser)
    options.add_trigger_options(parser)


def _run_stream(
    spark: SparkSession, args: Namespace, dataset: str, handler: BatchHandler
) -> None:
    run_batches(
        stream_dataset(spark, args.data_dir, dataset),
        args.checkpoint,
        handler,
        args.interval,
    )


def _count_topics(spark: SparkSession, args: Namespace) -> None:
    """Count change records per topic in five-minute windows."""
    _run_stream(
        spark, args, "change_records", TopicCounter(open_lake(spark, args)).apply_batch
    )


def _export_yarn(spark: SparkSession, args: Namespace) -> None:
    """Export YARN ResourceManager responses as labelled metric samples."""
    _run_stream(
        spark, args, "yarn_responses", YarnExporter(open_lake(spark, args)).apply_batch
    )


def _track_apps(spark: SparkSession, args: Namespace) -> None:
    """Track the latest state of each YARN application."""
    _run_stream(
        spark, args, "yarn_responses", AppTracker(open_lake(spark, args)).apply_batch
    )


def _add_export_graphite_options(parser: ArgumentParser) -> None:
    _add_stream_options(parser)
    add_setting(
        parser,
        "--rule-file",
        "a Graphite exporter mapping file to use instead",
        type=options.yaml_file,
    )
    parser.add_argument(
        "--environment",
        action="append",
        default=[],
        help="a prefix that Spark's paths begin with",
    )
    options.add_key_value_option(parser, "--label", "a label to add to every sample")


def _export_graphite(spark: SparkSession, args: Namespace) -> None:
    """Export Graphite lines as labelled metric samples aligned to the scrape interval."""
    rules = (
        rule_files.convert_graphite_config(args.rule_file)
        if args.rule_file
        else graphite.spark_rules(args.environment)
    )
    exporter = GraphiteExporter(open_lake(spark, args), rules, dict(args.label))
    _run_stream(spark, args, "graphite_lines", exporter.apply_batch)


def _add_export_beans_options(parser: ArgumentParser) -> None:
    _add_batch_options(parser)
    rule_group = parser.add_mutually_exclusive_group(required=True)
    rule_group.add_argument(
        "--rule-set",
        choices=jmx_rule_sets.BY_NAME,
        help="one of the built-in rule sets",
    )
    rule_group.add_argument(
        "--rule-file", type=options.yaml_file, help="a JMX exporter configuration file"
    )
    add_setting(parser, "--scrape-job", "take only the readings of this scrape job")
    add_setting(
        parser, "--table", "the lake table to replace with the samples", required=True
    )


def _export_beans(spark: SparkSession, args: Namespace) -> None:
    """Filter JMX MBean readings and export them as labelled metric samples."""
    rule_set = (
        jmx_rule_sets.BY_NAME[args.rule_set]
        if args.rule_set
        else rule_files.convert_jmx_config(args.rule_file)
    )
    readings_df = read_dataset(spark, args.data_dir, "bean_readings")
    if args.scrape_job:
        readings_df = readings_df.where(F.col("job_name") == args.scrape_job)
    open_lake(spark, args).table(args.table).replace(
        jmx.bean_samples(readings_df, rule_set)
    )


def _add_watch_alerts_options(parser: ArgumentParser) -> None:
    _add_stream_options(parser)
    add_setting(
        parser,
        "--thresholds",
        "YAML list of name, attribute, comparison and limit",
        type=options.yaml_file,
    )


def _watch_alerts(spark: SparkSession, args: Namespace) -> None:
    """Record one alert notification each time a series changes severity."""
    thresholds = [
        alerts.Condition(**entry) for entry in args.thresholds or ()
    ] or alerts.THRESHOLDS
    _run_stream(
        spark,
        args,
        "bean_readings",
        AlertWatcher(open_lake(spark, args), thresholds).apply_batch,
    )


def _add_ingest_catalog_options(parser: ArgumentParser) -> None:
    _add_stream_options(parser)
    add_setting(
        parser,
        "--filters",
        "YAML with each platform's allow and deny patterns",
        type=options.yaml_file,
    )


def _ingest_catalog(spark: SparkSession, args: Namespace) -> None:
    """Upsert new crawls into the asset catalog and flag assets that no longer exist."""
    filters = {
        platform: PlatformFilter(
            **{level: NamePatterns(**patterns) for level, patterns in levels.items()}
        )
        for platform, levels in (args.filters or {}).items()
    }
    catalog = AssetCatalog(open_lake(spark, args), filters)
    _run_stream(
        spark, args, "asset_crawls", lambda crawls_df, _: catalog.ingest(crawls_df)
    )


def _index_grams(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the n-gram index of asset descriptions from new crawls."""
    _run_stream(
        spark, args, "asset_crawls", NgramIndexer(open_lake(spark, args)).apply_batch
    )


def _reindex(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the n-gram index of all descriptions, replacing the old index only once the new one is complete."""
    crawls_df = read_dataset(spark, args.data_dir, "asset_crawls")
    grams.rebuild_index(open_lake(spark, args).table(grams.INDEX_TABLE), crawls_df)


def _add_search_options(parser: ArgumentParser) -> None:
    options.add_lake_options(parser)
    parser.add_argument("queries", nargs="+", help="the texts to search for")
    add_setting(
        parser,
        "--index",
        "the lake table with the gram index",
        default=grams.INDEX_TABLE,
    )
    add_setting(
        parser,
        "--hits",
        "how many assets to show per text",
        type=options.positive,
        default=10,
    )


def _search(spark: SparkSession, args: Namespace) -> None:
    """Search a stored n-gram index for partial word matches."""
    hits_df = grams.search(
        open_lake(spark, args).table(args.index).read(), args.queries, args.hits
    )
    hits_df.orderBy("query_text", "rank_no").show(
        args.hits * len(args.queries), truncate=False
    )


COMMANDS = (
    Command("count-topics", _add_stream_options, _count_topics),
    Command("export-yarn", _add_stream_options, _export_yarn),
    Command("track-apps", _add_stream_options, _track_apps),
    Command("export-graphite", _add_export_graphite_options, _export_graphite),
    Command("export-beans", _add_export_beans_options, _export_beans),
    Command("watch-alerts", _add_watch_alerts_options, _watch_alerts),
    Command("ingest-catalog", _add_ingest_catalog_options, _ingest_catalog),
    Command("index-grams", _add_stream_options, _index_grams),
    Command("reindex", _add_batch_options, _reindex),
    Command("search", _add_search_options, _search),
)
