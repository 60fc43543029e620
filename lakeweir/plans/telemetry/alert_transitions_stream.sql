WITH points AS (
    SELECT instance_name, bean, attribute_name, scraped_at, max(number_value) AS value
    FROM bean_readings
    WHERE isfinite(number_value)
    GROUP BY ALL
),
graded AS (
    SELECT *, CASE WHEN value > 3000 THEN 'critical' WHEN value > 1000 THEN 'warning' WHEN value >= 100 THEN 'elevated'
                   ELSE 'normal' END AS severity
    FROM points
    WHERE attribute_name = 'RpcQueueTimeAvgTime'
)
SELECT instance_name, bean, scraped_at,
       lag(severity, 1, 'normal') OVER (PARTITION BY instance_name, bean ORDER BY scraped_at) AS previous_severity,
       severity, value
FROM graded
QUALIFY severity <> previous_severity
