WITH envelope_fields AS (
    SELECT schema_id, subject, version_no, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
    FROM (SELECT *, json_extract(try_cast(schema_json AS JSON), '$.fields[*]') AS fields FROM schema_registry)
),
row_records AS (
    SELECT schema_id, subject, version_no, arg_min(json_extract(branch, '$.fields[*]'), place) AS fields
    FROM (SELECT *, unnest(json_extract(field, '$.type[*]')) AS branch FROM envelope_fields)
    WHERE (field ->> 'name') IN ('before', 'after') AND (branch ->> 'type') = 'record'
    GROUP BY ALL
),
branches AS (
    SELECT *, json_extract(field, '$.type[*]') AS options,
           if(json_type(field, '$.type') = 'ARRAY', list_filter(options, lambda o: o <> '"null"')[1], field -> 'type')
               AS chosen
    FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no FROM row_records)
),
row_fields AS (
    SELECT schema_id, subject, version_no, field_no::INT AS field_no, field ->> 'name' AS column_name,
           coalesce(chosen ->> '$."connect.name"', chosen ->> 'type', chosen ->> '$') AS logical_type,
           list_contains(options::TEXT[], '"null"') AS nullable
    FROM branches
),
types AS (
    SELECT subject, version_no, column_name, arg_min(logical_type, field_no) AS logical_type
    FROM row_fields GROUP BY ALL
),
steps AS (
    SELECT subject, version_no, lag(version_no) OVER (PARTITION BY subject ORDER BY version_no) AS previous_version
    FROM schema_registry
    QUALIFY previous_version IS NOT NULL
)
SELECT subject, version_no, previous_version, column_name,
       CASE WHEN o.logical_type IS NULL THEN 'added' WHEN n.logical_type IS NULL THEN 'dropped' ELSE 'retyped' END
           AS change_kind,
       o.logical_type AS old_type, n.logical_type AS new_type
FROM (
    SELECT s.*, t.column_name, t.logical_type
    FROM steps s JOIN types t ON t.subject = s.subject AND t.version_no = s.previous_version
) o
FULL JOIN (SELECT * FROM steps JOIN types USING (subject, version_no)) n
    USING (subject, version_no, previous_version, column_name)
WHERE o.logical_type IS DISTINCT FROM n.logical_type
