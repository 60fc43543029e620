WITH last_records AS (
    SELECT topic, count(DISTINCT partition_no) OVER same_key > 1 AS moved,
           produced_at < max(produced_at) OVER same_key AS overtaken
    FROM change_records
    WHERE msg_key IS NOT NULL
    WINDOW same_key AS (PARTITION BY topic, msg_key)
    QUALIFY row_number() OVER (PARTITION BY topic, msg_key ORDER BY offset_no DESC, partition_no DESC) = 1
)
SELECT topic, count(*) AS key_count, count(*) FILTER (moved) AS moved_keys,
       count(*) FILTER (moved AND overtaken) AS misordered_keys
FROM last_records
GROUP BY topic
