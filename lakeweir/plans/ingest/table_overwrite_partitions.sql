WITH initial AS (
    SELECT *, coalesce(strftime(create_datetime AT TIME ZONE 'UTC', '%Y-%m'), 'none') AS created_month FROM src_single
),
incoming AS (
    SELECT *, coalesce(strftime(create_datetime AT TIME ZONE 'UTC', '%Y-%m'), 'none') AS created_month FROM src_keyless
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM initial ANTI JOIN incoming USING (created_month)
