WITH good AS (
    SELECT DISTINCT cluster_name, scraped_at, try_cast(body AS JSON) AS document
    FROM yarn_responses
    WHERE api_path = '/ws/v1/cluster/metrics' AND http_status = 200 AND json_type(document) = 'OBJECT'
),
loads AS (
    SELECT cluster_name, scraped_at, document -> 'clusterMetrics' AS m FROM good WHERE json_type(m) = 'OBJECT'
),
failures AS (
    SELECT *, (SELECT max(scraped_at) FROM loads l WHERE l.cluster_name = r.cluster_name AND scraped_at <= ended_at)
        AS measured_at
    FROM job_runs r
    WHERE run_state = 'failed'
)
SELECT run_id, dag_id, measured_at, (m ->> 'availableMB')::BIGINT AS available_mb,
       (m ->> 'containersPending')::BIGINT AS containers_pending, (m ->> 'appsRunning')::BIGINT AS apps_running,
       (m ->> 'unhealthyNodes')::BIGINT AS unhealthy_nodes
FROM failures f LEFT JOIN loads l ON l.cluster_name = f.cluster_name AND l.scraped_at = measured_at
