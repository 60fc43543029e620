"""Derive source table metadata from ``information_schema`` rows.

``columns_df`` has one row per column and ``key_usage_df`` one row per constraint column. Both may cover
multiple servers. Per-table groups stay small because databases limit a table to a few thousand columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeweir.functions.names import bronze_name
from lakeweir.functions.source_types import to_lake_type

TABLE_ID_COLUMNS = ("server_name", "table_schema", "table_name")
IDENTITY_MARKERS = ("auto_increment", "identity")
# Data types that support range partitioning for parallel reads, by dialect.
SPLIT_TYPES = {
    "mysql": ("int", "bigint", "date", "datetime", "timestamp"),
    "mssql": ("date", "datetime", "datetime2", "timestamp"),
}
# LIKE patterns matching conventional SQL Server key constraint names.
KEY_CONSTRAINT_NAMES = ("pk_%", "cpk_%", "npk_%", "%_pk", "pk%_")


def find_primary_keys(columns_df: DataFrame, key_usage_df: DataFrame) -> DataFrame:
    """Return the ordered ``key_columns`` and their source (``found_in``) for each table with a primary key.

    A PRIMARY KEY constraint (``constraint``) takes precedence because it defines the key's column order.
    Otherwise, fall back to the columns flagged PRI (``column_flag``), in table order.
    """
    selected_columns = (*TABLE_ID_COLUMNS, "ordinal_position", "column_name")
    declared_df = key_usage_df.where("constraint_type = 'PRIMARY KEY'").selectExpr(
        *selected_columns, "true AS declared"
    )
    flagged_df = columns_df.where("column_key = 'PRI'").selectExpr(
        *selected_columns, "false AS declared"
    )
    keys_df = (
        declared_df.unionByName(flagged_df)
        .groupBy(*TABLE_ID_COLUMNS)
        .agg(
            F.bool_or("declared").alias("declared"),
            _collect_in_ordinal_order("column_name", where="declared").alias(
                "declared_columns"
            ),
            _collect_in_ordinal_order("column_name", where="NOT declared").alias(
                "flagged_columns"
            ),
        )
    )
    return keys_df.selectExpr(
        *TABLE_ID_COLUMNS,
        "IF(declared, declared_columns, flagged_columns) AS key_columns",
        "IF(declared, 'constraint', 'column_flag') AS found_in",
    )


def get_table_schemas(columns_df: DataFrame) -> DataFrame:
    """Return each table's ``columns`` as an ordered array of ``(name, declared_type)``."""
    column_expr = "struct(column_name AS name, IF(dialect = 'mssql', data_type, column_type) AS declared_type)"
    return columns_df.groupBy(*TABLE_ID_COLUMNS).agg(
        _collect_in_ordinal_order(column_expr).alias("columns")
    )


def choose_split_columns(columns_df: DataFrame) -> DataFrame:
    """Return each table's split column for parallel reads and the ``reason`` it was chosen.

    Prefer the first ``identity`` column, whose values are dense and indexed, then the first column of a
    supported ``type``. Tables with neither are omitted.
    """
    reason = F.when(F.col("extra").isin(*IDENTITY_MARKERS), "identity")
    for dialect, types in SPLIT_TYPES.items():
        reason = reason.when(
            (F.col("dialect") == dialect) & F.lower("data_type").isin(*types), "type"
        )
    candidates_df = columns_df.withColumn("reason", reason).where("reason IS NOT NULL")
    choice = F.min_by(
        F.struct("column_name", "ordinal_position", "data_type", "reason"),
        F.expr("struct(reason <> 'identity', ordinal_position)"),
    )
    return (
        candidates_df.groupBy(*TABLE_ID_COLUMNS)
        .agg(choice.alias("choice"))
        .select(*TABLE_ID_COLUMNS, "choice.*")
    )


def build_data_dictionary(columns_df: DataFrame, key_usage_df: DataFrame) -> DataFrame:
    """Return each column's type, length, nullability, default, identity flag and key membership."""
    join_keys = [*TABLE_ID_COLUMNS, "column_name"]
    patterns = ", ".join(f"'{pattern}'" for pattern in KEY_CONSTRAINT_NAMES)
    named_keys_df = (
        key_usage_df.where(f"constraint_name ILIKE ANY ({patterns})")
        .select(*join_keys)
        .distinct()
    )

    is_mssql = F.col("dialect") == "mssql"
    catalog_length = F.coalesce(
        F.col("character_maximum_length").cast("string"),
        F.concat("numeric_precision", F.lit(","), "numeric_scale"),
    )
    declared_length = F.get(
        F.regexp_extract_all(F.lower("column_type"), F.lit(r"(?s)\((.*)\)"), 1), 0
    )
    is_key = F.when(is_mssql, F.col("named_key")).otherwise(
        F.col("column_key") == "PRI"
    )
    return columns_df.join(
        named_keys_df.withColumn("named_key", F.lit(True)), join_keys, "left"
    ).select(
        *TABLE_ID_COLUMNS,
        "ordinal_position",
        "column_name",
        "data_type",
        F.when(is_mssql, catalog_length)
        .otherwise(declared_length)
        .alias("column_length"),
        F.col("is_nullable").eqNullSafe("YES").alias("nullable"),
        "column_default",
        F.lower("extra")
        .rlike("|".join(IDENTITY_MARKERS))
        .eqNullSafe(True)
        .alias("is_identity"),
        is_key.eqNullSafe(True).alias("is_key"),
    )


def with_lake_types(columns_df: DataFrame) -> DataFrame:
    """Add ``spark_type``, the data type of each column in the lake."""
    return columns_df.withColumn("spark_type", to_lake_type("dialect", "column_type"))


def find_bronze_name_collisions(columns_df: DataFrame) -> DataFrame:
    """Find tables on the same server whose bronze names collide after lowercasing."""
    tables_df = columns_df.groupBy(*TABLE_ID_COLUMNS).agg(
        F.count("*").alias("column_count")
    )
    names_df = tables_df.withColumn(
        "bronze_name", bronze_name("table_schema", "table_name")
    )
    counts_df = names_df.withColumn(
        "clash_size",
        F.count("*").over(Window.partitionBy("server_name", "bronze_name")),
    )
    return counts_df.where("clash_size > 1").select(
        *TABLE_ID_COLUMNS, "bronze_name", "clash_size", "column_count"
    )


def _collect_in_ordinal_order(expr: str, where: str = "true") -> Column:
    return F.expr(
        f"sort_array(collect_list(struct(ordinal_position, {expr} AS value)) FILTER (WHERE {where})).value"
    )
