WITH good AS (
    SELECT DISTINCT cluster_name, scraped_at, try_cast(body AS JSON) AS document
    FROM yarn_responses
    WHERE api_path = '/ws/v1/cluster/metrics' AND http_status = 200 AND json_type(document) = 'OBJECT'
),
loads AS (
    SELECT cluster_name, scraped_at, document -> 'clusterMetrics' AS m FROM good WHERE json_type(m) = 'OBJECT'
),
named AS (
    SELECT *, m -> field AS number,
           CASE WHEN field SIMILAR TO 'apps(Submitted|Completed|Failed|Killed)' THEN 'apps_' || field[5:] || '_total'
                WHEN field SIMILAR TO 'apps(Pending|Running)' THEN 'apps_' || field[5:]
                WHEN field SIMILAR TO '(total|reserved|available|allocated)MB' THEN 'memory_' || field[:-3] || '_bytes'
                WHEN field SIMILAR TO '(total|reserved|available|allocated)VirtualCores'
                    THEN 'cpu_cores_' || field[:-13]
                WHEN field SIMILAR TO 'containers(Allocated|Reserved|Pending)' THEN 'containers_' || field[11:]
                WHEN field SIMILAR TO '(total|active|lost|unhealthy|decommissioned|rebooted)Nodes'
                    THEN 'nodes_' || field[:-6]
           END AS name
    FROM (SELECT *, unnest(json_keys(m)) AS field FROM loads)
)
SELECT cluster_name, scraped_at,
       'yarn_' || regexp_replace(lower(name), '^(memory|cpu_cores|nodes)_total', '\1_all') AS metric,
       if(regexp_matches(metric, 'apps_.*_total|decommissioned|rebooted'), 'counter', 'gauge') AS kind,
       number::DOUBLE * if(field LIKE '%MB', 1048576, 1) AS value
FROM named
WHERE name IS NOT NULL AND json_type(number) IN ('BIGINT', 'UBIGINT')
