"""Options that several commands share."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql import SparkSession

from lakeweir.ingest.source_table import SourceTable, parse_table_list
from lakeweir.sources.lake import ICEBERG_CATALOG_TYPES, Lake, iceberg_catalog_config
from lakeweir.sources.message_log import FileLog, KafkaLog, MessageLog

ENVIRONMENT_PREFIX = "LAKEWEIR_"
KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class Command:
    """A subcommand. The docstring of ``run`` is its help text."""

    name: str
    add_options: Callable[[ArgumentParser], None]
    run: Callable[[SparkSession, Namespace], None]


def add_setting(
    parser: ArgumentParser,
    flag: str,
    help_text: str,
    required: bool = False,
    **kwargs: Any,
) -> None:
    """Add an option that defaults to an environment variable, e.g. ``LAKEWEIR_LAKE_ROOT`` for ``--lake-root``."""
    env_value = os.environ.get(
        ENVIRONMENT_PREFIX + flag.removeprefix("--").replace("-", "_").upper()
    )
    if env_value is not None:
        required, kwargs["default"] = False, env_value
    parser.add_argument(flag, help=help_text, required=required, **kwargs)


def add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    """Add an option that takes ``NAME=VALUE`` and can be repeated."""
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def add_tables_option(parser: ArgumentParser) -> None:
    """Add the ``--tables`` option for the list of source tables."""
    add_setting(
        parser,
        "--tables",
        "comma-separated source tables, as database.table",
        required=True,
        type=_tables,
    )


def add_data_dir_option(parser: ArgumentParser, required: bool = True) -> None:
    """Add the ``--data-dir`` option for the raw dataset directory."""
    add_setting(
        parser,
        "--data-dir",
        "the folder with the raw datasets, each as <name>.parquet",
        required,
    )


def add_lake_options(parser: ArgumentParser) -> None:
    """Add the options used by ``open_lake`` and ``build_session_config``."""
    add_setting(
        parser, "--lake-root", "the folder that holds the lake's tables", required=True
    )
    add_setting(parser, "--catalog", "the name of the lake's catalog", default="lake")
    add_setting(
        parser,
        "--catalog-type",
        "set the catalog up as an Iceberg catalog",
        choices=ICEBERG_CATALOG_TYPES,
    )
    add_key_value_option(
        parser, "--catalog-option", "an option of the Iceberg catalog, such as uri=..."
    )


def add_trigger_options(parser: ArgumentParser) -> None:
    """Add the checkpoint and trigger options shared by all streaming jobs."""
    add_setting(
        parser, "--checkpoint", "where the stream keeps its progress", required=True
    )
    add_setting(
        parser,
        "--interval",
        "keep running with this trigger, such as '5 minutes', instead of draining once",
    )


def add_log_options(parser: ArgumentParser) -> None:
    """Add the options used by ``open_log``."""
    add_setting(
        parser,
        "--log",
        f"{KAFKA_SCHEME}host:port, or a folder of records in Parquet",
        required=True,
    )
    add_setting(
        parser,
        "--starting-offsets",
        "where a first run begins in Kafka",
        default="earliest",
    )
    add_key_value_option(
        parser, "--kafka-option", "a Kafka client option, such as security.protocol=SSL"
    )


def build_session_config(args: Namespace) -> dict[str, str]:
    """Build the Spark session config from the parsed arguments."""
    if not getattr(args, "catalog_type", None):
        return {}
    return iceberg_catalog_config(
        args.catalog, args.catalog_type, args.lake_root, dict(args.catalog_option)
    )


def open_lake(spark: SparkSession, args: Namespace) -> Lake:
    """Return the ``Lake`` for the configured catalog and root directory."""
    return Lake(spark, args.catalog, args.lake_root)


def open_log(location: str, args: Namespace) -> MessageLog:
    """Return the Kafka or file-based message log at ``location``."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaLog(
            location.removeprefix(KAFKA_SCHEME),
            args.starting_offsets,
            dict(args.kafka_option),
        )
    return FileLog(location)


def positive(text: str) -> int:
    """Parse an argument as a positive integer."""
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a positive integer")
    return int(text)


def yaml_file(path: str) -> dict[str, Any]:
    """Load the YAML file at ``path``, for use as an argparse type."""
    try:
        return yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
    except (OSError, yaml.YAMLError) as error:
        raise ArgumentTypeError(str(error)) from error


def _tables(text: str) -> tuple[SourceTable, ...]:
    try:
        return parse_table_list(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value
