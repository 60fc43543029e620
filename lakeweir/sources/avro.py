"""Column expressions for decoding binary Avro.

Uses Spark's ``from_avro`` when the ``spark-avro`` package is installed. Otherwise falls back to an Arrow
UDF with the same return type, so downstream code works with either decoder.
"""

from __future__ import annotations

import itertools
import json
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

from lakeweir.sources import avro_batch

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

# Pickle the batch decoder by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(avro_batch)


def parse_schema(text: str) -> Any:
    """Parse schema JSON into a tree of dicts and union lists, inlining every named type reference.

    Each copy gets a unique name, so copies can be modified independently and still form a valid schema. Raises
    ``ValueError`` if the schema is malformed or recursive; Spark cannot represent recursive types.
    """
    named_types: dict[str, Any] = {}
    type_ids = itertools.count(1)

    def inline_named_types(node: Any, namespace: str) -> Any:
        if isinstance(node, list):
            return [inline_named_types(branch, namespace) for branch in node]
        node = {"type": node} if isinstance(node, str) else dict(node)
        avro_type = node["type"]
        if avro_type in PRIMITIVES:
            return node
        if avro_type in ("array", "map"):
            element_key = "items" if avro_type == "array" else "values"
            return node | {
                element_key: inline_named_types(node[element_key], namespace)
            }
        if avro_type not in ("record", "enum", "fixed"):
            return inline_named_types(
                named_types.get(f"{namespace}.{avro_type}") or named_types[avro_type],
                namespace,
            )
        qualifier, _, name = node["name"].rpartition(".")
        namespace = qualifier or node.get("namespace", namespace)
        if avro_type == "record":
            node["fields"] = [
                {"name": f["name"], "type": inline_named_types(f["type"], namespace)}
                for f in node["fields"]
            ]
        node |= {"name": f"Type{next(type_ids)}", "namespace": "lakeweir"}
        named_types[f"{namespace}.{name}" if namespace else name] = node
        return node

    try:
        return inline_named_types(json.loads(text), "")
    except (KeyError, TypeError, AttributeError) as error:
        raise ValueError(f"Not a usable Avro schema: {error!r}") from error


def get_non_null_branch(schema: Any) -> dict[str, Any]:
    """Return the first non-null branch of a union, or the schema itself if it is not a union."""
    if not isinstance(schema, list):
        return schema
    return next(
        (branch for branch in schema if branch["type"] != "null"), {"type": "null"}
    )


def decode_avro(spark: SparkSession, body: Column, schema: Any) -> Column:
    """Decode the Avro datum at the start of ``body`` using a parsed ``schema``; null or malformed input yields null.

    Record fields marked ``"skip": True`` are still validated, but may be omitted from the result.
    """
    if has_native_avro(spark):
        # PERMISSIVE mode decodes a malformed record as a struct of nulls. Wrap it to get a single null field instead.
        wrapper_schema = {
            "type": "record",
            "name": "Wrapper",
            "fields": [{"name": "datum", "type": schema}],
        }
        return from_avro(body, json.dumps(wrapper_schema), {"mode": "PERMISSIVE"})[
            "datum"
        ]
    return F.arrow_udf(
        lambda payloads: avro_batch.decode_batch(payloads, schema), spark_type(schema)
    )(body)


def spark_type(schema: Any) -> DataType:
    """Return the Spark data type for a parsed Avro schema."""
    return from_arrow_type(avro_batch.to_arrow_type(schema))


def has_native_avro(spark: SparkSession) -> bool:
    """Return whether the ``spark-avro`` package is on the session's classpath."""
    class_loader = (
        getattr(spark._jvm, "java.lang.Thread").currentThread().getContextClassLoader()
    )
    return (
        class_loader.getResource("org/apache/spark/sql/avro/AvroDataToCatalyst.class")
        is not None
    )
