WITH entries AS (
    SELECT *, unnest(names) AS source_table, generate_subscripts(names, 1)::INT AS entry_no
    FROM (SELECT *, regexp_extract_all(table_list, '[^, \t\r\n]([^,]*[^, \t\r\n])?') AS names FROM job_runs)
),
loads AS (
    SELECT *, catalog_name || '.' || lower(replace(source_table, '.', '_bronze.')) AS dataset
    FROM entries
    WHERE catalog_name IS NOT NULL AND regexp_full_match(source_table, '[^.]+\.[^.]+')
)
SELECT dataset, count(DISTINCT dag_id) AS jobs, last_loaded,
       (epoch_us(TIMESTAMPTZ '2026-01-03 00:00:00+00') - epoch_us(last_loaded)) / 3.6e9 AS age_hours,
       count(DISTINCT run_id) FILTER (run_state = 'failed' AND ended_at > coalesce(last_loaded, '-infinity'))
           AS failures_since
FROM (SELECT *, max(ended_at) FILTER (run_state = 'success') OVER (PARTITION BY dataset) AS last_loaded FROM loads)
GROUP BY ALL
