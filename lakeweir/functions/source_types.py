"""Type mappings from MySQL and SQL Server to the Spark types used in the lake."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeweir.functions.columns import ColumnOrName, map_lookup

# Dialect -> Spark type -> source type names. Unlisted source types fall back to string.
LAKE_TYPES = {
    "mysql": {
        "int": ("tinyint", "smallint", "int"),
        "bigint": ("bigint",),
        "double": ("float", "double"),
        "boolean": ("boolean",),
        "binary": ("blob",),
        "date": ("date",),
        "timestamp": ("time", "datetime", "timestamp"),
    },
    "mssql": {
        "smallint": ("tinyint", "smallint"),
        "int": ("int",),
        "bigint": ("bigint",),
        "float": ("real",),
        "double": ("float",),
        "decimal(38,10)": ("decimal", "numeric"),
        "decimal(19,4)": ("money",),
        "decimal(10,4)": ("smallmoney",),
        "boolean": ("bit",),
        "binary": ("binary", "varbinary", "image"),
        "date": ("date",),
        "timestamp": ("datetime", "datetime2", "smalldatetime"),
    },
}
MAX_DECIMAL_DIGITS = 38
MYSQL_DEFAULT_PRECISION = 10


def to_lake_type(dialect: ColumnOrName, column_type: ColumnOrName) -> Column:
    """Return the Spark type, as a DDL string, for a declared type such as ``int(10) unsigned``."""
    declared_type = F.lower(column_type)
    source_type = F.concat_ws(
        " ", dialect, F.regexp_extract(declared_type, r"\A[\p{L}\p{Nd}_]*", 0)
    )
    type_mapping = {
        f"{dialect_name} {name}": spark_type
        for dialect_name, lake_types in LAKE_TYPES.items()
        for spark_type, names in lake_types.items()
        for name in names
    }
    return (
        F.when(
            (source_type == "mysql int") & declared_type.contains("unsigned"), "bigint"
        )
        .when(source_type == "mysql decimal", _mysql_decimal_type(declared_type))
        .otherwise(F.coalesce(map_lookup(type_mapping, source_type), F.lit("string")))
    )


def _mysql_decimal_type(declared_type: Column) -> Column:
    """Preserve the declared precision and scale. Above Spark's maximum precision, use string to avoid data loss."""
    type_args = F.regexp_extract_all(declared_type, F.lit(r"\d+"), 0)
    precision = F.coalesce(
        F.get(type_args, 0), F.lit(str(MYSQL_DEFAULT_PRECISION))
    ).try_cast("bigint")
    scale = F.coalesce(F.get(type_args, 1), F.lit("0")).try_cast("bigint")
    decimal_ddl = F.format_string("decimal(%d,%d)", precision, scale)
    return F.when(precision <= MAX_DECIMAL_DIGITS, decimal_ddl).otherwise("string")
