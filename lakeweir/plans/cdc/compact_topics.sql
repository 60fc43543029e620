SELECT *
FROM change_records
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, partition_no, msg_key ORDER BY offset_no DESC) = 1
    AND msg_value IS NOT NULL
