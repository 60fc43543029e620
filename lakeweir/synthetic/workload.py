"""Synthetic workload job: generates a change log for each listed source table from the source's column catalog."""

from __future__ import annotations

from collections.abc import Sequence

from lakeweir.ingest.connectors import Source
from lakeweir.ingest.snapshot import TableLoad
from lakeweir.session import run_concurrently
from lakeweir.sources.lake import Lake
from lakeweir.sources.table import Table
from lakeweir.synthetic.tables import ChangeRates, generate_changes
from lakeweir.synthetic.values import build_column_specs


def write_workload(
    source: Source,
    lake: Lake,
    loads: Sequence[TableLoad],
    seed: int,
    max_changes: int | None = None,
    rates: ChangeRates = ChangeRates(),
) -> list[Table]:
    """Write up to ``max_changes`` changes per table (default: its row count) and return the logs in input order."""

    def write_change_log(load: TableLoad) -> Table:
        source_df = source.read(load.table, load.split_column)
        specs = build_column_specs(source.columns([load.table]), load.keys)
        change_log = lake.table(f"generated_{load.table.bronze_name}")
        change_log.replace(
            generate_changes(
                source_df,
                specs,
                source_df.count() if max_changes is None else max_changes,
                seed,
                rates,
            )
        )
        return change_log

    return run_concurrently(lake.spark, write_change_log, loads)
