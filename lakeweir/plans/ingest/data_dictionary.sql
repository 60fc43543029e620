SELECT server_name, table_schema, table_name, ordinal_position, column_name, data_type,
       CASE WHEN dialect = 'mssql'
           THEN coalesce(character_maximum_length::TEXT, numeric_precision || ',' || numeric_scale)
            WHEN column_type LIKE '%(%)%' THEN regexp_extract(lower(column_type), '(?s)\((.*)\)', 1)
       END AS column_length,
       is_nullable = 'YES' AS nullable, column_default,
       coalesce(extra ILIKE '%identity%' OR contains(lower(extra), 'auto_increment'), false) AS is_identity,
       CASE WHEN dialect <> 'mssql' THEN coalesce(column_key = 'PRI', false)
            ELSE EXISTS (
                SELECT 1 FROM key_usage k
                WHERE (k.server_name, k.table_schema, k.table_name, k.column_name)
                      = (c.server_name, c.table_schema, c.table_name, c.column_name)
                  AND regexp_full_match(lower(k.constraint_name), '(?s)[cn]?pk.+|.+pk')
            )
       END AS is_key
FROM column_catalog c
