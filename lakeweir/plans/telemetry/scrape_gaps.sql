WITH neighbours AS (
    SELECT instance_name, lag(scraped_at) OVER (PARTITION BY instance_name ORDER BY scraped_at) AS last_before,
           scraped_at AS first_after
    FROM (SELECT DISTINCT instance_name, scraped_at FROM bean_readings)
)
SELECT *, (epoch_us(first_after) - epoch_us(last_before)) / 1e6 AS gap_seconds,
       (epoch_us(first_after) - epoch_us(last_before) + 7500000) // 15000000 - 1 AS missed_scrapes
FROM neighbours
WHERE gap_seconds >= 22.5
