"""Deterministic, parallel generation of synthetic tables and valid change logs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.functions.columns import quoted
from lakeweir.operators.joins import lookup_join
from lakeweir.operators.ordered import block_id_from_number, with_running_sum
from lakeweir.sources.scratch import save
from lakeweir.synthetic.values import INTEGER_BITS, ColumnSpec, SeededSampler

_KEYS_PER_BLOCK = 16_384


@dataclass(frozen=True)
class ChangeRates:
    """The relative frequencies of inserts, updates and deletes. All zero means inserts only."""

    insert: float = 0.6
    update: float = 0.3
    delete: float = 0.1

    def __post_init__(self) -> None:
        if min(self.insert, self.update, self.delete) < 0:
            raise ValueError(f"Rates can't be negative: {self}")

    def op(self, fraction: str) -> str:
        """Return a SQL expression that maps a uniform random ``fraction`` to a CDC operation code."""
        total = self.insert + self.update + self.delete
        insert_cutoff, update_cutoff = (
            (self.insert / total, (self.insert + self.update) / total)
            if total
            else (1, 1)
        )
        return f"CASE WHEN {fraction} < {insert_cutoff}D THEN 'c' WHEN {fraction} < {update_cutoff}D THEN 'u' ELSE 'd' END"


def generate_table(
    spark: SparkSession, specs: Sequence[ColumnSpec], num_rows: int, seed: int
) -> DataFrame:
    """Generate ``num_rows`` rows without a shuffle. Identity and integer key columns are numbered from 1."""
    sampler = SeededSampler(seed, "_row_no")
    return (
        spark.range(1, num_rows + 1)
        .toDF("_row_no")
        .selectExpr(*map(sampler.column, specs))
    )


def generate_changes(
    table: DataFrame,
    specs: Sequence[ColumnSpec],
    max_changes: int,
    seed: int,
    rates: ChangeRates = ChangeRates(),
) -> DataFrame:
    """Generate up to ``max_changes`` change events that are valid when replayed on ``table`` in ``seq`` order.

    Inserts get unused keys. Updates and deletes sample uniformly from the table's keys and those inserted
    so far, and are dropped if their key was already deleted, or if the table has no key.
    """
    key_specs = [spec for spec in specs if spec.is_key]
    sampler = SeededSampler(seed, "seq")
    op_expr = rates.op(sampler.fraction("/op"))
    events = (
        table.sparkSession.range(1, max_changes + 1)
        .toDF("seq")
        .selectExpr("seq", f"{op_expr} AS op")
    )
    if not key_specs:
        insert_sampler = SeededSampler(
            seed, f"seq + {_find_unused_id_offset(table, specs, max_changes)}L"
        )
        return events.where("op = 'c'").selectExpr(
            "*", *map(insert_sampler.column, specs)
        )
    changes = _assign_keys(table, key_specs, events, max_changes, sampler).selectExpr(
        "seq",
        "op",
        *[quoted(spec.name) if spec.is_key else sampler.column(spec) for spec in specs],
    )
    value_columns = [spec.name for spec in specs if not spec.is_key]
    return changes.withColumns(
        {name: F.expr(f"IF(op = 'd', NULL, {quoted(name)})") for name in value_columns}
    )


def _assign_keys(
    table: DataFrame,
    key_specs: Sequence[ColumnSpec],
    events: DataFrame,
    num_events: int,
    sampler: SeededSampler,
) -> DataFrame:
    """Assign keys by slot: existing keys get 1 to n, each insert gets the next, and other events sample a used slot."""
    key_names = [quoted(spec.name) for spec in key_specs]
    num_rows = table.count()
    is_insert = F.expr("bigint(op = 'c')")
    with_insert_counts = with_running_sum(
        events,
        [],
        ["seq"],
        block_id_from_number("seq", num_events),
        "_inserts",
        is_insert,
    )
    slots_in_use = f"({num_rows}L + _inserts)"
    slot_expr = f"IF(op = 'c', {slots_in_use}, 1 + {sampler.below('/slot', f'nullif({slots_in_use}, 0)')}) AS _slot"
    saved_events = save(
        with_insert_counts.selectExpr("seq", "op", "_inserts", slot_expr),
        inserts=F.max("_inserts"),
    )

    # One sequence column is enough to make a key unique, so other integer key columns get random values.
    sequence_spec = _find_sequence_column(key_specs)
    key_specs = [
        (
            replace(spec, is_key=False, nullable=False)
            if spec.counts_rows and spec != sequence_spec
            else spec
        )
        for spec in key_specs
    ]
    id_offset = _find_unused_id_offset(
        table, key_specs, saved_events.totals["inserts"] or 0
    )
    inserts = saved_events.rows.where("op = 'c'").selectExpr(
        "_slot", f"_inserts + {id_offset}L AS _key_no"
    )
    new_keys = inserts.selectExpr(
        "_slot", *map(SeededSampler(sampler.seed, "_key_no").column, key_specs)
    )
    all_keys = _number_keys_by_hash(table.select(*key_names), num_rows).unionByName(
        new_keys
    )

    first_deletes = (
        saved_events.rows.where("op = 'd'")
        .groupBy("_slot")
        .agg(F.min("seq").alias("_deleted_at"))
    )
    key_lookup = all_keys.join(first_deletes, "_slot", "left")
    return lookup_join(saved_events.rows, key_lookup, ["_slot"]).where(
        "_deleted_at IS NULL OR seq <= _deleted_at"
    )


def _number_keys_by_hash(keys: DataFrame, num_rows: int) -> DataFrame:
    """Number unique keys from 1 in hash order, which avoids skew regardless of the key distribution."""
    key_names = [quoted(name) for name in keys.columns]
    block_id = F.shiftright(
        "_hash",
        63 - min(num_rows // _KEYS_PER_BLOCK, math.isqrt(num_rows)).bit_length(),
    )
    hashed_keys = keys.withColumn("_hash", F.xxhash64(*key_names))
    return with_running_sum(
        hashed_keys, [], ["_hash", *key_names], block_id, "_slot", F.lit(1)
    ).drop("_hash")


def _find_sequence_column(specs: Sequence[ColumnSpec]) -> ColumnSpec | None:
    """Return the column that gets sequential IDs: the identity column, or else the first integer key column."""
    return max(
        (spec for spec in specs if spec.counts_rows),
        key=lambda spec: spec.is_identity,
        default=None,
    )


def _find_unused_id_offset(
    table: DataFrame, specs: Sequence[ColumnSpec], num_ids: int
) -> int:
    """Return an offset followed by ``num_ids`` unused IDs: the max ID, or a gap's start if that would overflow."""
    sequence_spec = _find_sequence_column(specs)
    if sequence_spec is None:
        return table.count()
    ids = table.select(F.col(quoted(sequence_spec.name)).cast("bigint").alias("id"))
    max_id = ids.agg(F.max("id")).first()[0] or 0
    max_offset = 2 ** INTEGER_BITS.get(sequence_spec.spark_type, 63) - 1 - num_ids
    if max_id <= max_offset:
        return max_id
    # A large enough gap can't fit inside a bucket of this width, so it must start at some bucket's max ID.
    used_ids = ids.where("id > 0").unionByName(table.sparkSession.range(1))
    buckets = used_ids.groupBy(F.expr(f"id div {num_ids} AS cell")).agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    adjacent_buckets = buckets.join(
        buckets.selectExpr("cell - 1 AS cell", "first AS following"), "cell", "left"
    )
    gaps = adjacent_buckets.where(
        f"last <= {max_offset} AND (following IS NULL OR following - last > {num_ids})"
    )
    offset = gaps.agg(F.min("last")).first()[0]
    if offset is None:
        raise ValueError(
            f"{sequence_spec.name} has no {num_ids} consecutive unused values"
        )
    return offset
