WITH responses AS (
    SELECT *, coalesce(http_status = 200 AND json_type(document) = 'OBJECT', false) AS good,
           list_filter(
               json_keys(document, 'clusterMetrics'),
               lambda field: json_type(document, '/clusterMetrics/' || field) IN ('BIGINT', 'UBIGINT') AND (
                   field SIMILAR TO 'apps(Submitted|Completed|Failed|Killed|Pending|Running)'
                   OR field SIMILAR TO '(total|reserved|available|allocated)(MB|VirtualCores)'
                   OR field SIMILAR TO 'containers(Allocated|Reserved|Pending)'
                   OR field SIMILAR TO '(total|active|lost|unhealthy|decommissioned|rebooted)Nodes'
               )
           ) AS metrics,
           list_filter(json_extract_string(document, '$.apps.app[*].state'), lambda state: state = 'RUNNING') AS running
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS document FROM yarn_responses)
)
SELECT cluster_name, scraped_at,
       count(*) FILTER (good AND api_path = '/ws/v1/cluster/info' AND json_type(document, 'clusterInfo') = 'OBJECT')
           AS info_samples,
       coalesce(sum(len(metrics)) FILTER (good AND api_path = '/ws/v1/cluster/metrics'), 0)::BIGINT AS metric_samples,
       coalesce(sum(len(running)) FILTER (good AND api_path = '/ws/v1/cluster/apps'), 0)::BIGINT AS app_samples,
       count(*) FILTER (NOT good) AS bad_responses
FROM responses
GROUP BY ALL
