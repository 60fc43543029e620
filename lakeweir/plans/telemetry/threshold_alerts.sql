WITH points AS (
    SELECT instance_name, bean, attribute_name, scraped_at, max(number_value) AS value
    FROM bean_readings
    WHERE isfinite(number_value)
    GROUP BY ALL
)
SELECT *, CASE attribute_name
    WHEN 'RpcQueueTimeAvgTime' THEN
        CASE WHEN value > 3000 THEN 'critical' WHEN value > 1000 THEN 'warning' WHEN value >= 100 THEN 'elevated' END
    WHEN 'VolumeFailures' THEN CASE WHEN value > 0 THEN 'critical' END
    WHEN 'MissingBlocks' THEN CASE WHEN value > 0 THEN 'fatal' END
END AS severity
FROM points
WHERE severity IS NOT NULL
