WITH frames AS (
    SELECT *, nullif(regexp_extract(hex(msg_key), '^00(.{8,})', 1), '') AS key_hex,
           nullif(regexp_extract(hex(msg_value), '^00(.{8,})', 1), '') AS value_hex
    FROM change_records
    WHERE topic IN ('local.store.tb_lower', 'local.store.TB_COMPOSITE_KEY')
)
SELECT topic[7:] AS source_table, partition_no, offset_no,
       ('0x' || key_hex[:8])::BIGINT AS key_schema_id, unhex(key_hex[9:]) AS key_body,
       ('0x' || value_hex[:8])::BIGINT AS value_schema_id, unhex(value_hex[9:]) AS value_body
FROM frames
