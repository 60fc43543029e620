SELECT * REPLACE (integer1::BIGINT + 1 AS integer1, TIMESTAMPTZ '2026-01-03 00:00:00+00' AS update_timestamp)
FROM src_single SEMI JOIN src_keyless USING (id)
UNION ALL
SELECT * FROM src_single ANTI JOIN src_keyless USING (id)
