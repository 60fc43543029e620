WITH aligned AS (
    SELECT *, to_timestamp(floor(epoch(scraped_at) / 15) * 15) AS step_start
    FROM bean_readings
    WHERE cluster_name IS NOT NULL AND bean = 'kafka.controller:type=KafkaController,name=ActiveControllerCount'
      AND attribute_name = 'Value' AND isfinite(number_value)
    QUALIFY row_number() OVER (
        PARTITION BY cluster_name, instance_name, step_start ORDER BY scraped_at DESC, number_value DESC
    ) = 1
)
SELECT cluster_name, step_start, sum(number_value) AS active_controllers, count(*) AS reporting,
       if(active_controllers < 1, 'none_active', 'several_active') AS alert
FROM aligned
GROUP BY cluster_name, step_start
HAVING active_controllers <> 1
