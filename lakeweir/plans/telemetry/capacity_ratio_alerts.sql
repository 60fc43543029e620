WITH points AS (
    SELECT instance_name, bean, attribute_name, scraped_at, max(number_value) AS value
    FROM bean_readings
    WHERE isfinite(number_value)
    GROUP BY ALL
)
SELECT instance_name, bean, scraped_at,
       if(part.attribute_name = 'CapacityUsed', 'capacity_used', 'capacity_remaining') AS alert,
       100 * part.value / whole.value AS percentage
FROM points part JOIN points whole USING (instance_name, bean, scraped_at)
WHERE whole.attribute_name = 'CapacityTotal' AND whole.value > 0
  AND (part.attribute_name = 'CapacityUsed' AND percentage > 85
       OR part.attribute_name = 'CapacityRemaining' AND percentage < 10)
