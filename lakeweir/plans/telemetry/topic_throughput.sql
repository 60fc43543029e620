WITH counts AS (
    SELECT cluster_name, instance_name, scraped_at, max(number_value) AS value,
           regexp_extract(bean, '^kafka\.server:type=BrokerTopicMetrics,name=MessagesInPerSec,topic=([^,]+)$', 1)
               AS topic
    FROM bean_readings
    WHERE cluster_name IS NOT NULL AND attribute_name = 'Count' AND isfinite(number_value) AND topic <> ''
    GROUP BY ALL
),
increases AS (
    SELECT *, if(value < lag(value) OVER series, value, value - lag(value) OVER series) AS increase
    FROM counts
    WINDOW series AS (PARTITION BY cluster_name, instance_name, topic ORDER BY scraped_at)
)
SELECT cluster_name, topic, to_timestamp(floor(epoch(scraped_at) / 300) * 300) AS window_start,
       sum(increase) AS messages, count(DISTINCT instance_name) AS brokers, sum(increase) / 300 AS messages_per_second
FROM increases
WHERE increase IS NOT NULL
GROUP BY ALL
