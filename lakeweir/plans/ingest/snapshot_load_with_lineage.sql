WITH loads AS (
    SELECT 'store.tb_lower' AS source_table, ['id'] AS key_columns, (SELECT count(*) FROM src_single) AS rows_written,
           (SELECT list(column_name) FROM (DESCRIBE src_single)) AS all_columns
    UNION ALL
    SELECT 'store.TB_COMPOSITE_KEY', ['id', 'date1', 'integer1', 'char36'], (SELECT count(*) FROM src_composite),
           (SELECT list(column_name) FROM (DESCRIBE src_composite))
),
edges AS (
    SELECT source_table, rows_written, unnest(all_columns) AS source_column, 'copied' AS derivation FROM loads
    UNION ALL
    SELECT source_table, rows_written, unnest(key_columns), 'hashed' FROM loads
)
SELECT 'snapshot_with_lineage' AS job_name, source_table, source_column,
       'iceberg://lake.' || lower(replace(source_table, '.', '_bronze.')) AS dataset_uri,
       if(derivation = 'copied', source_column, 'row_key') AS target_column, derivation, rows_written
FROM edges
