"""Plan discovery and lookup of each plan's equivalent SQL file."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from lakeweir.plans.catalog import dependencies, inventory, search
from lakeweir.plans.cdc import bronze, changes, log
from lakeweir.plans.ingest import generated, maintenance, snapshots, source_catalog
from lakeweir.plans.telemetry import beans, clusters, monitoring, pushed_metrics

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    snapshots,
    source_catalog,
    maintenance,
    generated,
    bronze,
    changes,
    log,
    clusters,
    pushed_metrics,
    beans,
    monitoring,
    inventory,
    dependencies,
    search,
)


def get_all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def summary(plan: Plan) -> str:
    """Return the first line of a plan's docstring."""
    return plan.__doc__.partition("\n")[0]


def get_equivalent_sql(plan: Plan) -> str | None:
    """Return a plan's equivalent DuckDB query over views named after the datasets, or ``None`` if it has none."""
    if not (package := plan.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / f"{plan.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
