WITH points AS (
    SELECT instance_name, bean, attribute_name, scraped_at, max(number_value) AS value
    FROM bean_readings
    WHERE isfinite(number_value)
    GROUP BY ALL
),
observed AS (
    SELECT instance_name, bean, scraped_at, 100 * part.value / whole.value AS percentage,
           (epoch_us(scraped_at) - max(epoch_us(scraped_at)) OVER (PARTITION BY instance_name, bean)) / 3.6e9 AS hours
    FROM points part JOIN points whole USING (instance_name, bean, scraped_at)
    WHERE part.attribute_name = 'CapacityUsed' AND whole.attribute_name = 'CapacityTotal' AND whole.value > 0
)
SELECT instance_name, bean, count(*) AS observations, max(scraped_at) AS last_observed,
       regr_slope(percentage, hours) AS slope_per_hour, regr_intercept(percentage, hours) AS fitted_percentage,
       CASE WHEN fitted_percentage >= 85 THEN 0
            WHEN slope_per_hour > 0.000001 THEN (85 - fitted_percentage) / slope_per_hour END AS hours_to_limit
FROM observed
GROUP BY instance_name, bean
HAVING count(*) >= 2
