SELECT server_name, table_schema, table_name, count(*)::INT AS column_count,
       string_agg(column_name || ' ' || if(dialect = 'mssql', data_type, column_type), '; ' ORDER BY ordinal_position)
           AS column_list
FROM column_catalog
GROUP BY ALL
