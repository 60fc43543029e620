SELECT year(utc)::INT AS year, month(utc)::INT AS month, day(utc)::INT AS day, partition_no, offset_no, produced_at,
       octet_length(msg_value)::INT AS value_bytes
FROM (SELECT *, produced_at AT TIME ZONE 'UTC' AS utc FROM change_records)
WHERE topic = 'local.store.tb_lower' AND utc::DATE BETWEEN DATE '2025-12-31' AND DATE '2026-01-01'
