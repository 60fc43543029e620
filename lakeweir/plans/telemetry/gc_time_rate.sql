WITH points AS (
    SELECT instance_name, bean, attribute_name, scraped_at, max(number_value) AS value
    FROM bean_readings
    WHERE isfinite(number_value)
    GROUP BY ALL
),
members AS (
    SELECT p.instance_name, p.bean, p.scraped_at AS window_end, epoch_us(m.scraped_at) AS micros, m.value,
           lag(m.value) OVER (PARTITION BY p.instance_name, p.bean, p.scraped_at ORDER BY m.scraped_at) AS earlier
    FROM points p JOIN points m USING (instance_name, bean, attribute_name)
    WHERE attribute_name = 'GcTimeMillis' AND epoch_us(p.scraped_at) - epoch_us(m.scraped_at) BETWEEN 0 AND 299999999
)
SELECT instance_name, bean, window_end AS scraped_at, count(*) AS window_points,
       sum(if(value < earlier, value, value - earlier)) / nullif((max(micros) - min(micros)) / 1e6, 0) AS rate
FROM members
GROUP BY ALL
