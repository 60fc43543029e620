WITH winners AS (
    SELECT id, varchar36, integer1, decimal1, update_timestamp
    FROM src_keyless
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY update_timestamp DESC NULLS LAST, integer1 DESC NULLS LAST, decimal1 DESC NULLS LAST,
                 varchar36 DESC NULLS LAST
    ) = 1
)
SELECT *, if(id IN (SELECT id FROM src_single), 'updated', 'inserted') AS outcome FROM winners
UNION ALL
SELECT id, varchar36, integer1, decimal1, update_timestamp, 'kept' FROM src_single ANTI JOIN winners USING (id)
