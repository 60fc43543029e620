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
)
SELECT * EXCLUDE (version_no) FROM row_fields
