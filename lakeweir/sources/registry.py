"""Avro schema lookup through a schema registry's HTTP API or an export of its contents."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from http import HTTPStatus
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.sources.datasets import SCHEMAS
from lakeweir.sources.scratch import create_literal_df

TIMEOUT_SECONDS = 30


class SchemaRegistry(Protocol):
    """A registry queried as messages arrive, so that a running job picks up new schema versions."""

    def schemas(self, schema_ids_df: DataFrame) -> DataFrame:
        """Return ``(schema_id, schema_json)`` for at least the registered IDs in ``schema_ids_df.schema_id``."""

    def newest(self, subjects: Collection[str]) -> dict[str, str]:
        """Return the latest schema for each subject, omitting unknown subjects."""


@dataclass(frozen=True)
class ExportedRegistry:
    """A ``SchemaRegistry`` that reloads its ``schema_id, subject, version_no, schema_json`` rows on every lookup."""

    read: Callable[[], DataFrame]

    def schemas(self, schema_ids_df: DataFrame) -> DataFrame:
        """Return all schemas, leaving the filtering to the downstream join."""
        return self.read().select("schema_id", "schema_json")

    def newest(self, subjects: Collection[str]) -> dict[str, str]:
        """Return the latest schema for each subject, omitting unknown subjects."""
        versions = (
            self.read().where(F.col("subject").isin(*subjects)).groupBy("subject")
        )
        return dict(versions.agg(F.max_by("schema_json", "version_no")).collect())


class HttpRegistry:
    """A ``SchemaRegistry`` HTTP client. Registered schemas are immutable, so they are cached by ID."""

    def __init__(self, base_url: str) -> None:
        self._address = base_url.rstrip("/")
        self._known: dict[int, str] = {}

    def schemas(self, schema_ids_df: DataFrame) -> DataFrame:
        """Return the requested schemas. Misses aren't cached, so an unknown ID is retried when it recurs."""
        schema_rows = []
        for [schema_id] in (
            schema_ids_df.select("schema_id").dropna().distinct().toLocalIterator()
        ):
            if schema_json := self._known.get(schema_id) or self._fetch(
                f"schemas/ids/{schema_id}"
            ):
                schema_rows.append(
                    (schema_id, self._known.setdefault(schema_id, schema_json))
                )
        return create_literal_df(
            schema_ids_df.sparkSession,
            schema_rows,
            "schema_id bigint, schema_json string",
        )

    def newest(self, subjects: Collection[str]) -> dict[str, str]:
        """Return the latest schema for each subject, omitting unknown subjects."""
        schemas = {
            subject: self._fetch(f"subjects/{quote(subject, safe='')}/versions/latest")
            for subject in subjects
        }
        return {
            subject: schema_json
            for subject, schema_json in schemas.items()
            if schema_json
        }

    def _fetch(self, resource: str) -> str | None:
        try:
            with urlopen(
                f"{self._address}/{resource}", timeout=TIMEOUT_SECONDS
            ) as response:
                payload = json.load(response)
        except HTTPError as error:
            if error.code == HTTPStatus.NOT_FOUND:
                return None
            raise
        return (
            payload["schema"] if payload.get("schemaType", "AVRO") == "AVRO" else None
        )


def open_registry(spark: SparkSession, location: str) -> SchemaRegistry:
    """Return a registry for an HTTP(S) URL or the path of a Parquet export."""
    if location.startswith(("http://", "https://")):
        return HttpRegistry(location)
    return ExportedRegistry(
        lambda: spark.read.schema(SCHEMAS["schema_registry"]).parquet(location)
    )
