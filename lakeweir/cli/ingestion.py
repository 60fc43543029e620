"""Ingestion commands: snapshots, CDC streams and topic mirroring."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from contextlib import nullcontext
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakeweir.cdc.apply import REJECT_TABLE
from lakeweir.cdc.avro_format import AvroFormat
from lakeweir.cdc.envelope import MessageFormat
from lakeweir.cdc.json_format import JsonFormat
from lakeweir.cli import options
from lakeweir.cli.options import Command, add_setting
from lakeweir.ingest.bronze import AUDIT, AuditColumns
from lakeweir.ingest.column_lineage import ColumnLineage
from lakeweir.ingest.connectors import ExportedSource, JdbcSource, Source
from lakeweir.ingest.snapshot import discover_loads, load_tables
from lakeweir.sources import jdbc
from lakeweir.sources.registry import open_registry
from lakeweir.streaming.changes import (
    DEFAULT_BATCH_LIMIT,
    ChangeJob,
    ChangeSettings,
    TableLayout,
)
from lakeweir.streaming.progress import record_events
from lakeweir.streaming.topics import mirror_topics

# A password passed on the command line would be visible in the process list.
PASSWORD_ENV_VAR = f"{options.ENVIRONMENT_PREFIX}DB_PASSWORD"


def _add_bronze_options(parser: ArgumentParser) -> None:
    options.add_tables_option(parser)
    options.add_lake_options(parser)
    add_setting(
        parser,
        "--applied-at-column",
        "the bronze column for a row's time",
        default=AUDIT.applied_at,
    )
    add_setting(
        parser,
        "--row-key-column",
        "the bronze column for a key's hash",
        default=AUDIT.row_key,
    )


def _get_audit_columns(args: Namespace) -> AuditColumns:
    return AuditColumns(args.applied_at_column, args.row_key_column)


def _add_snapshot_options(parser: ArgumentParser) -> None:
    _add_bronze_options(parser)
    add_setting(
        parser,
        "--db-host",
        "the source server, or its name in the exported catalog",
        required=True,
    )
    add_setting(
        parser,
        "--db-type",
        "the kind of server",
        choices=jdbc.DIALECTS,
        default="mysql",
    )
    add_setting(
        parser,
        "--db-port",
        "the source server's port, if not the usual one",
        type=options.positive,
    )
    add_setting(
        parser,
        "--db-user",
        f"the database user, whose password is read from {PASSWORD_ENV_VAR}",
    )
    options.add_key_value_option(
        parser, "--db-option", "a further connection property, such as encrypt=false"
    )
    add_setting(
        parser,
        "--ranges",
        "parallel reads per table",
        type=options.positive,
        default=jdbc.DEFAULT_RANGES,
    )
    options.add_data_dir_option(parser, required=False)
    options.add_key_value_option(
        parser,
        "--export",
        "with --data-dir, a source table and the dataset that holds its rows",
    )
    add_setting(
        parser,
        "--tables-at-once",
        "how many tables to load side by side",
        type=options.positive,
        default=4,
    )
    add_setting(parser, "--lineage-job", "record column lineage under this job name")


def _run_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Copy source tables into the bronze layer; report on all of them, then fail if any failed."""
    lake = options.open_lake(spark, args)
    source = _create_source(spark, args)
    audit_columns = _get_audit_columns(args)
    on_loaded = (
        ColumnLineage(lake, args.lineage_job, audit_columns).record
        if args.lineage_job
        else None
    )
    loads = discover_loads(source, args.tables)
    report = load_tables(
        source,
        lake,
        loads,
        datetime.now(UTC),
        on_loaded,
        args.tables_at_once,
        audit_columns,
    )
    report.to_frame(spark).drop("error_text").show(len(loads), truncate=False)
    report.raise_for_failures()
    print(report.summary())


def _create_source(spark: SparkSession, args: Namespace) -> Source:
    if args.data_dir:
        return ExportedSource(spark, args.data_dir, args.db_host, dict(args.export))
    credentials = {"user": args.db_user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {name: value for name, value in credentials.items() if value} | dict(
        args.db_option
    )
    database = jdbc.Database.at(args.db_type, args.db_host, args.db_port, **properties)
    return JdbcSource(spark, database, args.db_host, args.ranges)


def _add_changes_options(parser: ArgumentParser) -> None:
    _add_bronze_options(parser)
    options.add_log_options(parser)
    options.add_trigger_options(parser)
    add_setting(
        parser,
        "--topic-prefix",
        "what precedes a table's name in its topic",
        required=True,
    )
    add_setting(
        parser,
        "--registry",
        "the schema registry's URL or Parquet export; without it, messages are JSON",
    )
    add_setting(
        parser,
        "--batch-limit",
        "records per batch",
        type=options.positive,
        default=DEFAULT_BATCH_LIMIT,
    )
    add_setting(
        parser,
        "--source-zone",
        "the source database's time zone, such as Asia/Seoul",
        default="UTC",
    )
    add_setting(
        parser,
        "--layouts",
        "YAML with the columns and keys of tables to create",
        type=options.yaml_file,
    )
    add_setting(
        parser,
        "--reject-table",
        "the lake table for unusable messages",
        default=REJECT_TABLE,
    )
    add_setting(
        parser,
        "--name",
        "the stream's name in metrics and events",
        default="lakeweir_changes",
    )
    add_setting(
        parser, "--events", "record the stream's start, progress and end in this folder"
    )
    options.add_key_value_option(
        parser,
        "--time-encoding",
        "for JSON, a temporal column and its connector encoding",
    )
    parser.add_argument(
        "--upper-case-fields",
        action="store_true",
        help="JSON fields are the columns in upper case",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unusable message instead of storing it",
    )


def _run_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge the change messages of source tables into their bronze tables, from the checkpoint on."""
    layouts = {
        table: TableLayout(StructType.fromDDL(layout["columns"]), tuple(layout["keys"]))
        for table, layout in (args.layouts or {}).items()
    }
    settings = ChangeSettings(
        tables=args.tables,
        topic_prefix=args.topic_prefix,
        checkpoint=args.checkpoint,
        batch_limit=args.batch_limit,
        source_zone=args.source_zone,
        audit=_get_audit_columns(args),
        layouts=layouts,
        interval=args.interval,
        strict=args.strict,
        reject_table=args.reject_table,
        stream_name=args.name,
    )
    job = ChangeJob(
        options.open_lake(spark, args), _create_message_format(spark, args), settings
    )
    with record_events(spark, args.name, args.events) if args.events else nullcontext():
        job.run(options.open_log(args.log, args))


def _create_message_format(spark: SparkSession, args: Namespace) -> MessageFormat:
    if args.registry:
        return AvroFormat(open_registry(spark, args.registry))
    return JsonFormat(dict(args.time_encoding), args.upper_case_fields)


def _add_mirror_options(parser: ArgumentParser) -> None:
    options.add_log_options(parser)
    options.add_trigger_options(parser)
    add_setting(parser, "--to", "the log to copy to, written like --log", required=True)
    add_setting(
        parser, "--pattern", "a regular expression for whole topic names", required=True
    )


def _run_mirror(spark: SparkSession, args: Namespace) -> None:
    """Copy the matching topics to another log, with names and bytes unchanged."""
    source = options.open_log(args.log, args)
    destination = options.open_log(args.to, args)
    mirror_topics(
        spark, source, destination, args.pattern, args.checkpoint, args.interval
    )


COMMANDS = (
    Command("snapshot", _add_snapshot_options, _run_snapshot),
    Command("changes", _add_changes_options, _run_changes),
    Command("mirror", _add_mirror_options, _run_mirror),
)
