WITH good AS (
    SELECT DISTINCT cluster_name, scraped_at, try_cast(body AS JSON) AS document
    FROM yarn_responses
    WHERE api_path = '/ws/v1/cluster/metrics' AND http_status = 200 AND json_type(document) = 'OBJECT'
),
loads AS (
    SELECT cluster_name, scraped_at, document -> 'clusterMetrics' AS m FROM good WHERE json_type(m) = 'OBJECT'
)
SELECT cluster_name, (scraped_at AT TIME ZONE 'UTC')::DATE AS report_day, count(*) AS scrapes,
       avg(share) AS mean_memory_share, max(share) AS peak_memory_share,
       count(*) FILTER ((m ->> 'containersPending')::BIGINT > 0) AS scrapes_waiting,
       count(*) FILTER ((m ->> 'lostNodes')::BIGINT > 0 OR (m ->> 'unhealthyNodes')::BIGINT > 0) AS scrapes_degraded
FROM (SELECT *, (m ->> 'allocatedMB')::BIGINT / (m ->> 'totalMB')::BIGINT AS share FROM loads)
WHERE share IS NOT NULL AND (m ->> 'totalMB')::BIGINT > 0
GROUP BY ALL
