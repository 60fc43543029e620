SELECT id, char36 AS data FROM src_single
UNION ALL
SELECT integer1, varchar36 FROM src_keyless
