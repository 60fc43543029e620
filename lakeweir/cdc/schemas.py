"""Extract row columns from registered message schemas and track schema evolution across versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.functions.json_text import is_json_object
from lakeweir.operators.merge import get_latest_per_key
from lakeweir.operators.ordered import block_id_from_number, with_previous
from lakeweir.operators.projection import evaluate_once


def list_logical_types(registry: DataFrame) -> DataFrame:
    """List every schema's row fields in order, each with its ``logical_type`` and whether it is ``nullable``.

    The logical type is the field's ``connect.name`` if present, otherwise its Avro type. Key and
    heartbeat schemas have no row fields.
    """
    fields = _with_row_fields(registry).selectExpr(
        "schema_id", "subject", "posexplode(row_fields) AS (place, field)"
    )
    return fields.selectExpr("schema_id", "subject", "place + 1 AS field_no", "field.*")


def detect_schema_changes(registry: DataFrame) -> DataFrame:
    """List the columns ``added``, ``dropped`` or ``retyped`` between consecutive versions of each subject."""
    versions = _with_row_fields(registry).select(
        "subject", "version_no", "schema_id", "row_fields"
    )
    version_pairs = with_previous(
        get_latest_per_key(versions, ["subject", "version_no"], ["schema_id"]),
        keys=["subject"],
        order=["version_no"],
        block=block_id_from_number("version_no"),
        columns=["version_no", "row_fields"],
        where=F.isnotnull("previous"),
    )
    columns = version_pairs.selectExpr(
        "*",
        "explode(array_union(previous.row_fields.column_name, row_fields.column_name)) AS column_name",
    )
    field_pairs = columns.selectExpr(
        "subject",
        "version_no",
        "previous.version_no AS previous_version",
        "column_name",
        "get(previous.row_fields, int(array_position(previous.row_fields.column_name, column_name)) - 1) AS old",
        "get(row_fields, int(array_position(row_fields.column_name, column_name)) - 1) AS new",
    )
    classified = field_pairs.selectExpr(
        "* EXCEPT (old, new)",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped'
                WHEN NOT old.logical_type <=> new.logical_type THEN 'retyped' END AS change_kind""",
        "old.logical_type AS old_type",
        "new.logical_type AS new_type",
    )
    return classified.where("change_kind IS NOT NULL")


def _with_row_fields(registry: DataFrame) -> DataFrame:
    """Add ``row_fields``: the fields of the record type defined inline by the before or after image."""
    schema = F.when(is_json_object("schema_json"), F.try_parse_json("schema_json"))
    images = F.filter(
        _get_variant_array(schema, "$.fields"),
        lambda field: _text(field, "$.name").isin("before", "after"),
    )
    branches = F.flatten(
        F.array_compact(
            F.transform(images, lambda image: _get_variant_array(image, "$.type"))
        )
    )
    record = F.get(
        F.filter(branches, lambda branch: _text(branch, "$.type") == "record"), 0
    )
    return evaluate_once(
        registry,
        row_fields=F.coalesce(
            F.transform(_get_variant_array(record, "$.fields"), _describe_field),
            F.array(),
        ),
    )


def _describe_field(field: Column) -> Column:
    union = _get_variant_array(field, "$.type")
    non_null_branch = F.get(
        F.filter(union, lambda branch: _text(branch, "$") != "null"), 0
    )
    field_type = F.when(
        F.isnull(union), F.try_variant_get(field, "$.type", "variant")
    ).otherwise(non_null_branch)
    logical_type = F.coalesce(
        _text(field_type, "$['connect.name']"),
        _text(field_type, "$.type"),
        _text(field_type, "$"),
    )
    return F.struct(
        _text(field, "$.name").alias("column_name"),
        logical_type.alias("logical_type"),
        F.exists(union, lambda branch: _text(branch, "$") == "null")
        .eqNullSafe(True)
        .alias("nullable"),
    )


def _text(node: Column, path: str) -> Column:
    return F.try_variant_get(node, path, "string")


def _get_variant_array(node: Column, path: str) -> Column:
    return F.try_variant_get(node, path, "array<variant>")
