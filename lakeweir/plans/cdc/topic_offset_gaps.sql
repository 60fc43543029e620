SELECT topic, partition_no, lag(offset_no) OVER log + 1 AS first_missing, offset_no - 1 AS last_missing,
       offset_no - lag(offset_no) OVER log - 1 AS missing_count, lag(produced_at) OVER log AS produced_before,
       produced_at AS produced_after
FROM (SELECT DISTINCT topic, partition_no, offset_no, produced_at FROM change_records)
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY missing_count > 0
