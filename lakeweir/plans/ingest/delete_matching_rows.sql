SELECT *
FROM src_single ANTI JOIN src_keyless USING (id)
