WITH entries AS (
    SELECT *, unnest(names) AS source_table, generate_subscripts(names, 1)::INT AS entry_no
    FROM (SELECT *, regexp_extract_all(table_list, '[^, \t\r\n]([^,]*[^, \t\r\n])?') AS names FROM job_runs)
),
loads AS (
    SELECT *, catalog_name || '.' || lower(replace(source_table, '.', '_bronze.')) AS dataset
    FROM entries
    WHERE catalog_name IS NOT NULL AND regexp_full_match(source_table, '[^.]+\.[^.]+')
)
SELECT dag_id, source_table, dataset, 'iceberg://' || dataset AS dataset_uri, count(DISTINCT run_id) AS runs,
       max(started_at) AS last_started
FROM loads
GROUP BY ALL
