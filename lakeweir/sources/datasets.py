"""The platform's raw datasets, each stored as a Parquet file or directory ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeweir.sources.files import SharedPath, escape_glob

SCHEMAS = {
    "change_records": """
        topic string, partition_no int, offset_no bigint, produced_at timestamp, msg_key binary, msg_value binary""",
    "schema_registry": "schema_id bigint, subject string, version_no int, schema_json string",
    "column_catalog": """
        server_name string, dialect string, table_schema string, table_name string, column_name string,
        ordinal_position int, data_type string, column_type string, column_key string, extra string,
        is_nullable string, column_default string, character_maximum_length bigint, numeric_precision int,
        numeric_scale int""",
    "key_usage": """
        server_name string, table_schema string, table_name string, constraint_name string,
        constraint_type string, column_name string, ordinal_position int""",
    "job_runs": """
        run_id bigint, dag_id string, task_id string, cluster_name string, run_state string, started_at timestamp,
        ended_at timestamp, catalog_name string, topic_prefix string, table_list string""",
    "yarn_responses": "cluster_name string, scraped_at timestamp, api_path string, http_status int, body string",
    "graphite_lines": "received_at timestamp, raw_line string",
    "bean_readings": """
        instance_name string, cluster_name string, job_name string, scraped_at timestamp, bean string,
        attribute_name string, number_value double, text_value string""",
    "asset_crawls": """
        urn string, recipe string, crawled_at timestamp, platform string, database_name string, table_name string,
        asset_type string, description string, field_descriptions array<string>, browse_path string,
        upstreams array<string>""",
}
SCHEMAS["kafka_readings"] = SCHEMAS["bean_readings"]
DEFAULT_BATCH_BYTES = 8 * 1024**3
FILE_AGE_SETTING = "spark.lakeweir.maxFileAge"


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset. Source table exports have no declared schema, so it is inferred from their files."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(escape_glob(dataset_path(data_dir, name)))


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int | None = None
) -> DataFrame:
    """Read a dataset as a file stream; see ``stream_files``."""
    return stream_files(spark, dataset_path(data_dir, name), SCHEMAS[name], max_bytes)


def stream_files(
    spark: SparkSession, path: str, schema: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path``, oldest first, in size-limited micro-batches of whole files.

    Each batch reads up to ``max_bytes`` (default ``DEFAULT_BATCH_BYTES``), but always at least one file. Batches are
    planned from the file listing alone, so a restart doesn't reopen processed files. File names are tracked forever,
    unless ``FILE_AGE_SETTING`` (e.g. ``30d``) sets a maximum age for new files, relative to the latest file.
    """
    location = SharedPath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"There is nothing to stream at {path}")
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    pattern = f"{escape_glob(str(location.parent))}/{{{escape_glob(location.name)}}}"
    source = escape_glob(path) if location.is_folder() else pattern
    # The default maxFileAge would skip late-arriving files more than a week older than the latest file.
    reader = spark.readStream.schema(schema).option(
        "maxFileAge", spark.conf.get(FILE_AGE_SETTING, "36500d")
    )
    return reader.option(
        "maxBytesPerTrigger", max_bytes or DEFAULT_BATCH_BYTES
    ).parquet(source)
