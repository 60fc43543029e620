"""Tables stored as plain Parquet directories, for clusters without a transactional table format.

Each write goes to a new directory and becomes visible once a small versioned manifest references it. Nothing is
overwritten or deleted, so failed writes don't affect readers. Concurrent writers are not supported. Merges are
copy-on-write: they rewrite the affected partitions, so a read is a single scan. Consecutive merges can defer and share
that rewrite: each only appends its changes, which are merged on read until ``settle`` compacts them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeweir.functions.columns import quoted
from lakeweir.operators.joins import broadcast_if_small
from lakeweir.operators.merge import get_latest_per_key
from lakeweir.operators.projection import conform_to_schema
from lakeweir.session import run_concurrently
from lakeweir.sources.files import SharedPath, escape_glob
from lakeweir.sources.scratch import create_literal_df, save, temporary_results
from lakeweir.sources.table import DELETED, POSITION

_COMMIT = "_commit"
_PARTITION = "_partition"
_UNPARTITIONED_NAME = "all"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16


@dataclass(frozen=True)
class _Manifest:
    """Snapshot metadata. ``rows`` and ``positions`` map partitions to directories of data and per-key merged positions.

    ``deferred`` lists the directories of changes that are committed but not yet compacted.
    """

    version: int
    columns: dict[str, Any]
    rows: dict[str, str] = field(default_factory=dict)
    properties: dict[str, str] = field(default_factory=dict)
    positions: dict[str, str] = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)
    partitioning: str | None = None
    deferred: list[str] = field(default_factory=list)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


class FolderTable:
    """A ``Table`` stored in a single directory on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = SharedPath(spark, location)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        latest_file = self._pointer_file()
        return int(latest_file.name.partition(".")[0]) if latest_file else 0

    def schema(self) -> StructType:
        """Return the table schema."""
        return self._pointer().schema

    def properties(self) -> dict[str, str]:
        """Return the table properties."""
        return self._pointer().properties

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or time travel to an earlier ``version`` for recovery."""
        manifest = self._pointer(version)
        rows = self._scan(manifest.rows.values(), manifest.schema)
        if not manifest.deferred:
            return rows
        changes = self._deferred_changes(manifest).alias("new")
        if POSITION in changes.columns:
            positions_schema = changes.select(
                *map(quoted, manifest.keys), POSITION
            ).schema
            positions = self._scan(manifest.positions.values(), positions_schema).alias(
                "old"
            )
            changes = changes.join(positions, _is_late(manifest.keys), "left_anti")
        unchanged_rows = rows.alias("old").join(
            changes, _key_join_condition(manifest.keys), "left_anti"
        )
        return unchanged_rows.unionByName(
            changes.where(f"NOT {DELETED}").drop(DELETED, POSITION)
        )

    def replace(
        self, rows: DataFrame, properties: Mapping[str, str] | None = None
    ) -> None:
        """Create the table, or replace its data, schema and properties."""
        self._publish(
            _Manifest(
                self.version() + 1,
                rows.schema.jsonValue(),
                self._write(rows),
                dict(properties or {}),
            )
        )

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        partition: Column | None = None,
        defer: bool = False,
    ) -> None:
        """Merge changes by rewriting the affected partitions, or only append the changes if ``defer`` is set."""
        if not defer:
            self.settle(partition)
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        metadata_columns = [
            name for name in (DELETED, POSITION) if name in changes.columns
        ]
        current = (
            self._pointer()
            if self.exists()
            else _Manifest(0, changes.drop(*metadata_columns).schema.jsonValue())
        )
        if current.keys and current.keys != list(keys):
            raise ValueError(
                f"{self.location} is merged by {current.keys}, not by {list(keys)}"
            )
        updated = replace(current, version=current.version + 1, keys=list(keys))
        changes = conform_to_schema(changes, current.schema, keep=metadata_columns)
        if defer:
            # Codegen doesn't inline string literals, so a string version lets commits reuse the generated code.
            change_dirs = self._write(
                changes.withColumn(_COMMIT, F.lit(_commit_name(updated.version)))
            )
            self._publish(
                replace(updated, deferred=[*current.deferred, *change_dirs.values()])
            )
        else:
            self._publish(self._merged(updated, changes, partition))

    def settle(self, partition: Column | None = None) -> None:
        """Compact all deferred changes in one rewrite. Query results don't change, so the version isn't incremented."""
        if self.exists() and (current := self._pointer()).deferred:
            updated = self._merged(
                replace(current, deferred=[]),
                self._deferred_changes(current),
                partition,
            )
            self._publish(updated, ".settled")

    def _deferred_changes(self, manifest: _Manifest) -> DataFrame:
        """Return the latest deferred change per key, ordered by position and then by commit."""
        changes = self.spark.read.parquet(*self._paths(manifest.deferred))
        order_by = [name for name in (POSITION, _COMMIT) if name in changes.columns]
        return get_latest_per_key(changes, manifest.keys, order_by).drop(_COMMIT)

    def _merged(
        self, current: _Manifest, changes: DataFrame, partition: Column | None
    ) -> _Manifest:
        """Rewrite the partitions affected by ``changes`` and return the updated manifest."""
        metadata_columns = [
            name for name in (DELETED, POSITION) if name in changes.columns
        ]
        updated = replace(current, partitioning=str(partition))
        if not current.rows and POSITION not in metadata_columns:
            return replace(
                updated,
                rows=self._write(
                    changes.where(f"NOT {DELETED}").drop(DELETED), partition
                ),
            )

        with temporary_results():
            staged = save(changes, partitions=F.collect_set(_partition_name(partition)))
            affected = {*staged.totals["partitions"]}
            if current.partitioning != updated.partitioning:
                affected |= {*current.rows, *current.positions}
            join_condition = _key_join_condition(current.keys)
            key_columns = [quoted(key) for key in current.keys]

            def read_partitions(
                dirs: Mapping[str, str], template: DataFrame
            ) -> DataFrame:
                return self._scan(
                    [dirs[name] for name in affected & dirs.keys()], template.schema
                ).alias("old")

            def rewrite_partitions(
                dirs: Mapping[str, str], upserts: DataFrame
            ) -> dict[str, str]:
                changed_keys = broadcast_if_small(staged.select(*key_columns)).alias(
                    "new"
                )
                # Put the upserts first in the union so the write uses their session's configuration.
                merged = upserts.unionByName(
                    read_partitions(dirs, upserts).join(
                        changed_keys, join_condition, "left_anti"
                    )
                )
                unaffected = {
                    name: directory
                    for name, directory in dirs.items()
                    if name not in affected
                }
                return unaffected | (self._write(merged, partition) if affected else {})

            if POSITION in metadata_columns and affected & current.positions.keys():
                incoming = staged.select(*key_columns, POSITION)
                positions = read_partitions(current.positions, incoming.rows)
                newer = positions.join(
                    broadcast_if_small(incoming).alias("new"),
                    _is_late(current.keys),
                    "left_semi",
                )
                staged = save(
                    staged.rows.alias("new").join(newer, join_condition, "left_anti")
                )
            writes = {
                "rows": (
                    current.rows,
                    staged.rows.where(f"NOT {DELETED}").drop(*metadata_columns),
                )
            }
            if POSITION in metadata_columns:
                writes["positions"] = (
                    current.positions,
                    staged.rows.select(*key_columns, POSITION),
                )
            output_dirs = run_concurrently(
                self.spark, lambda args: rewrite_partitions(*args), writes.values()
            )
        return replace(updated, **dict(zip(writes, output_dirs)))

    def _paths(self, dirs: Iterable[str]) -> list[str]:
        return [escape_glob(str(self.location / directory)) for directory in dirs]

    def _scan(self, dirs: Iterable[str], schema: StructType) -> DataFrame:
        paths = self._paths(dirs)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    def _write(
        self, rows: DataFrame, partition: Column | None = None
    ) -> dict[str, str]:
        """Write rows to a new directory and return a mapping of partition names to relative paths."""
        data_dir = self.location / f"data-{uuid.uuid4().hex}"
        if partition is None:
            rows.write.parquet(str(data_dir))
            return {_UNPARTITIONED_NAME: data_dir.name}
        clustered = rows.withColumn(_PARTITION, _partition_name(partition)).hint(
            "rebalance", _PARTITION
        )
        clustered.write.partitionBy(_PARTITION).parquet(str(data_dir))
        names = [
            child.name
            for child in data_dir.children()
            if child.name.startswith(f"{_PARTITION}=")
        ]
        return {name.partition("=")[2]: f"{data_dir.name}/{name}" for name in names}

    def _pointer_file(self, version: int | None = None) -> SharedPath | None:
        """Find the manifest file for ``version`` (default: latest). A compacted manifest sorts after the original."""
        return (self.location / "_commits").last_child(
            f"{_commit_name(version)}*" if version else "[0-9]*"
        )

    def _pointer(self, version: int | None = None) -> _Manifest:
        if not (manifest_file := self._pointer_file(version)):
            missing = f"version {version} of a table" if version else "table"
            raise FileNotFoundError(f"There is no {missing} at {self.location}")
        return _Manifest(**json.loads(manifest_file.read_text()))

    def _publish(self, manifest: _Manifest, suffix: str = "") -> None:
        manifest_file = (
            self.location / "_commits" / f"{_commit_name(manifest.version)}{suffix}"
        )
        manifest_file.publish_text(json.dumps(asdict(manifest)))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so tasks don't have to buffer and sort their rows by partition.

    Rows are already clustered, so each task writes few partitions; beyond ``_MAX_OPEN_FILES`` it falls back to sorting.
    The setting is session-wide, so use a dedicated session, such as a streaming query's own.
    """
    previous_value = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(int(previous_value), _MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_value)


def _commit_name(version: int) -> str:
    return f"{version:012d}"


def _key_join_condition(keys: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"old.{key} <=> new.{key}" for key in map(quoted, keys)))


def _is_late(keys: Sequence[str]) -> Column:
    return _key_join_condition(keys) & F.expr(f"old.{POSITION} > new.{POSITION}")


def _partition_name(partition: Column | None) -> Column:
    if partition is None:
        return F.lit(_UNPARTITIONED_NAME)
    return F.coalesce(partition.cast("long").cast("string"), F.lit("null"))
