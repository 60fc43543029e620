WITH exports AS (
    SELECT 'src_single' AS table_name, true AS is_row, * FROM src_single
    UNION ALL BY NAME SELECT 'src_composite' AS table_name, true AS is_row, * FROM src_composite
    UNION ALL BY NAME SELECT 'src_keyless' AS table_name, true AS is_row, * FROM src_keyless
    UNION ALL BY NAME SELECT unnest(['src_single', 'src_composite', 'src_keyless']) AS table_name, false AS is_row
),
numbers AS (
    SELECT table_name, is_row, id, integer1::BIGINT AS integer1, integer2, unsigned_int,
           (date1 - DATE '1970-01-01')::BIGINT AS date1, epoch_us(datetime1) AS datetime1,
           epoch_us(create_datetime) AS create_datetime, epoch_us(update_timestamp) AS update_timestamp
    FROM exports
)
SELECT table_name, column_name, min(number) AS lower_bound, max(number) AS upper_bound,
       count(*) FILTER (is_row AND number IS NULL) AS null_rows, if(count(number) = 0, 1, 20) AS range_count
FROM numbers UNPIVOT INCLUDE NULLS (
    number FOR column_name
        IN (id, integer1, integer2, unsigned_int, date1, datetime1, create_datetime, update_timestamp)
)
GROUP BY ALL
