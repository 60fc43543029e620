"""Commands for running plans, generating test data and showing lake tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import DataFrame, SparkSession

from lakeweir.cli import options
from lakeweir.cli.options import Command, add_setting
from lakeweir.ingest.connectors import ExportedSource
from lakeweir.plans.listing import get_all_plans, summary
from lakeweir.synthetic.tables import ChangeRates, generate_changes, generate_table
from lakeweir.synthetic.values import build_column_specs


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write all rows as Parquet to this new folder, instead of showing the first",
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)


def _add_plan_options(parser: ArgumentParser) -> None:
    plans = get_all_plans()
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        [
            "plans:",
            *[f"  {name}\n      {summary(plan)}" for name, plan in plans.items()],
        ]
    )
    parser.add_argument(
        "name", choices=plans, metavar="name", help="one of the plans below"
    )
    options.add_data_dir_option(parser)
    _add_output_options(parser)


def _run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job or report on a data directory."""
    _write_or_show(get_all_plans()[args.name](spark, args.data_dir), args)


def _add_generate_options(parser: ArgumentParser) -> None:
    options.add_tables_option(parser)
    options.add_data_dir_option(parser)
    options.add_lake_options(parser)
    add_setting(
        parser, "--db-host", "the tables' server in the column catalog", required=True
    )
    add_setting(
        parser, "--rows", "rows per table", type=options.positive, required=True
    )
    add_setting(
        parser,
        "--changes",
        "also generate a log of up to this many changes per table",
        type=options.positive,
    )
    add_setting(
        parser, "--seed", "the same seed gives the same data", type=int, default=42
    )
    parser.add_argument(
        "--rates",
        nargs=3,
        type=float,
        default=(),
        metavar=("INSERT", "UPDATE", "DELETE"),
    )


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Generate synthetic source tables and optional change logs in the <database>_generated namespace."""
    lake = options.open_lake(spark, args)
    source = ExportedSource(spark, args.data_dir, args.db_host, {})
    for table in args.tables:
        specs = build_column_specs(source.columns([table]))
        name = f"{table.database}_generated.{table.table}".lower()
        target = lake.table(name)
        target.replace(generate_table(spark, specs, args.rows, args.seed))
        if args.changes:
            changes_df = generate_changes(
                target.read(), specs, args.changes, args.seed, ChangeRates(*args.rates)
            )
            lake.table(f"{name}_changes").replace(changes_df)


def _add_show_options(parser: ArgumentParser) -> None:
    options.add_lake_options(parser)
    parser.add_argument("table", help="a lake table, as namespace.table")
    _add_output_options(parser)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current rows of a lake table."""
    _write_or_show(options.open_lake(spark, args).table(args.table).read(), args)


COMMANDS = (
    Command("plan", _add_plan_options, _run_plan),
    Command("generate", _add_generate_options, _generate),
    Command("show", _add_show_options, _show),
)
