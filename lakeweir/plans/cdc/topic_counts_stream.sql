SELECT topic, to_timestamp(floor(epoch(produced_at) / 300) * 300) AS window_start,
       CASE WHEN topic IN ('local.store.tb_lower', 'local.store.TB_COMPOSITE_KEY') THEN topic[7:] END AS source_table,
       count(*) AS row_count, count(*) - count(msg_value) AS tombstones,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM change_records
GROUP BY ALL
