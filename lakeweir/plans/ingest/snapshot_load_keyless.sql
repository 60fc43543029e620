SELECT *, TIMESTAMPTZ '2025-12-29 00:00:00+00' AS applied_at
FROM src_keyless
