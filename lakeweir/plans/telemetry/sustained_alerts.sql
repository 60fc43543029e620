WITH points AS (
    SELECT instance_name, bean, attribute_name, scraped_at, max(number_value) AS value
    FROM bean_readings
    WHERE isfinite(number_value)
    GROUP BY ALL
),
observed AS (
    SELECT instance_name, bean, scraped_at, 'heap_high' AS alert, 100 * part.value / whole.value AS level,
           level >= 90 AS holds
    FROM points part JOIN points whole USING (instance_name, bean, scraped_at)
    WHERE part.attribute_name = 'MemHeapUsedM' AND whole.attribute_name = 'MemHeapMaxM' AND whole.value > 0
    UNION ALL
    SELECT instance_name, bean, scraped_at, 'under_replicated', value, value > 0
    FROM points
    WHERE attribute_name = 'UnderReplicatedBlocks'
),
linked AS (
    SELECT *, lag(holds) OVER series
               AND epoch_us(scraped_at) - epoch_us(lag(scraped_at) OVER series) <= 60000000 AS continues
    FROM observed
    WINDOW series AS (PARTITION BY instance_name, bean, alert ORDER BY scraped_at)
)
SELECT instance_name, bean, alert, min(scraped_at) AS started_at, max(scraped_at) AS ended_at,
       count(*) AS observations, max(level) AS peak
FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER series AS period FROM linked
      WINDOW series AS (PARTITION BY instance_name, bean, alert ORDER BY scraped_at))
WHERE holds
GROUP BY instance_name, bean, alert, period
HAVING epoch_us(ended_at) - epoch_us(started_at) >= 120000000
