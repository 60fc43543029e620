WITH framed AS (
    SELECT topic, produced_at,
           CASE WHEN hex(msg_value) LIKE '00________%'
               THEN ('0x' || hex(msg_value)[3:10])::BIGINT END AS value_schema_id,
           CASE WHEN hex(msg_key) LIKE '00________%' THEN ('0x' || hex(msg_key)[3:10])::BIGINT END AS key_schema_id
    FROM (SELECT DISTINCT * FROM change_records)
)
SELECT topic, value_schema_id, key_schema_id, count(*) AS records, min(produced_at) AS first_produced,
       max(produced_at) AS last_produced, any_value(version_no) AS value_version
FROM framed LEFT JOIN schema_registry ON schema_id = value_schema_id
WHERE value_schema_id IS NOT NULL
GROUP BY ALL
