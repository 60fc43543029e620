SELECT server_name, table_schema, table_name, column_name, ordinal_position, data_type,
       CASE WHEN extra IN ('auto_increment', 'identity') THEN 'identity' ELSE 'type' END AS reason
FROM column_catalog
WHERE extra IN ('auto_increment', 'identity')
   OR dialect = 'mysql' AND lower(data_type) IN ('int', 'bigint', 'date', 'datetime', 'timestamp')
   OR dialect = 'mssql' AND lower(data_type) IN ('date', 'datetime', 'datetime2', 'timestamp')
QUALIFY row_number() OVER (PARTITION BY server_name, table_schema, table_name ORDER BY reason, ordinal_position) = 1
