WITH entries AS (
    SELECT *, unnest(names) AS source_table, generate_subscripts(names, 1)::INT AS entry_no
    FROM (SELECT *, regexp_extract_all(table_list, '[^, \t\r\n]([^,]*[^, \t\r\n])?') AS names FROM job_runs)
)
SELECT run_id, entry_no, source_table, len(pieces) IN (2, 3) AND NOT list_contains(pieces, '') AS well_formed,
       CASE WHEN well_formed THEN catalog_name || '.' || pieces[1] || '_bronze.' || pieces[-1] END AS target,
       CASE WHEN well_formed THEN '/lake/' || pieces[1] || '_bronze/' || pieces[-1] END AS location,
       CASE WHEN well_formed THEN topic_prefix || '.' || source_table END AS topic
FROM (SELECT *, string_split(lower(source_table), '.') AS pieces FROM entries)
