WITH declared AS (
    SELECT *, regexp_extract(lower(column_type), '^[\pL\p{Nd}_]*') AS name,
           regexp_extract_all(column_type, '\d+')::BIGINT[] AS numbers
    FROM column_catalog
)
SELECT server_name, table_schema, table_name, ordinal_position, column_name,
       coalesce(CASE dialect
           WHEN 'mysql' THEN CASE
               WHEN name = 'int' AND column_type ILIKE '%unsigned%' THEN 'bigint'
               WHEN name IN ('tinyint', 'smallint', 'int') THEN 'int'
               WHEN name IN ('bigint', 'boolean', 'date') THEN name
               WHEN name IN ('float', 'double') THEN 'double'
               WHEN name = 'blob' THEN 'binary'
               WHEN name IN ('time', 'datetime', 'timestamp') THEN 'timestamp'
               WHEN name = 'decimal' AND coalesce(numbers[1], 10) <= 38
                   THEN format('decimal({},{})', coalesce(numbers[1], 10), coalesce(numbers[2], 0))
           END
           WHEN 'mssql' THEN CASE
               WHEN name IN ('tinyint', 'smallint') THEN 'smallint'
               WHEN name IN ('int', 'bigint', 'date') THEN name
               WHEN name = 'bit' THEN 'boolean'
               WHEN name IN ('decimal', 'numeric') THEN 'decimal(38,10)'
               WHEN name = 'money' THEN 'decimal(19,4)'
               WHEN name = 'smallmoney' THEN 'decimal(10,4)'
               WHEN name = 'float' THEN 'double'
               WHEN name = 'real' THEN 'float'
               WHEN name IN ('datetime', 'datetime2', 'smalldatetime') THEN 'timestamp'
               WHEN name IN ('binary', 'varbinary', 'image') THEN 'binary'
           END
       END, 'string') AS spark_type
FROM declared
