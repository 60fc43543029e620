"""CLI entry point: parse the arguments and run the selected command."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

import lakeweir
from lakeweir.cli import ingestion, options, platform, tools
from lakeweir.ingest.snapshot import SnapshotError
from lakeweir.session import get_session
from lakeweir.streaming.runner import CheckpointBusyError

log = logging.getLogger("lakeweir")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return 0 on success. Invalid settings exit with status 2 before Spark starts."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = get_session(f"lakeweir {args.command}", options.build_session_config(args))
    try:
        args.run(spark, args)
    except (SnapshotError, CheckpointBusyError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lakeweir",
        description=lakeweir.__doc__,
        epilog=f"A setting such as --lake-root can also come from the variable {options.ENVIRONMENT_PREFIX}LAKE_ROOT.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command in (*ingestion.COMMANDS, *platform.COMMANDS, *tools.COMMANDS):
        subparser = subparsers.add_parser(
            command.name, help=command.run.__doc__, description=command.run.__doc__
        )
        command.add_options(subparser)
        subparser.set_defaults(run=command.run)
    return parser
