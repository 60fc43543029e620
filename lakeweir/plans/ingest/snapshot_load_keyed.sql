SELECT *, TIMESTAMPTZ '2025-12-29 00:00:00+00' AS applied_at,
       md5(concat_ws('|', id, date1, integer1, char36)) AS row_key
FROM src_composite
