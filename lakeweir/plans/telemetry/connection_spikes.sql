WITH points AS (
    SELECT instance_name, bean, attribute_name, scraped_at, max(number_value) AS value
    FROM bean_readings
    WHERE isfinite(number_value)
    GROUP BY ALL
),
models AS (
    SELECT instance_name, bean, attribute_name, median(value) AS baseline, greatest(mad(value), 1) AS spread
    FROM points
    WHERE attribute_name = 'NumOpenConnections' AND scraped_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT instance_name, bean, scraped_at, value, baseline, spread, (value - baseline) / spread AS score
FROM points JOIN models USING (instance_name, bean, attribute_name)
WHERE scraped_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND score > 6
