WITH declared AS (
    SELECT server_name, table_schema, table_name,
           string_agg(column_name, ',' ORDER BY ordinal_position, column_name) AS key_columns,
           count(*)::INT AS key_size, 'constraint' AS found_in
    FROM key_usage
    WHERE constraint_type = 'PRIMARY KEY'
    GROUP BY ALL
)
SELECT * FROM declared
UNION ALL
SELECT server_name, table_schema, table_name, string_agg(column_name, ',' ORDER BY ordinal_position), count(*)::INT,
       'column_flag'
FROM column_catalog ANTI JOIN declared USING (server_name, table_schema, table_name)
WHERE column_key = 'PRI'
GROUP BY ALL
