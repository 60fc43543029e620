WITH good AS (
    SELECT DISTINCT cluster_name, scraped_at, try_cast(body AS JSON) AS document
    FROM yarn_responses
    WHERE api_path = '/ws/v1/cluster/apps' AND http_status = 200 AND json_type(document) = 'OBJECT'
),
entries AS (
    SELECT cluster_name, scraped_at, unnest(apps) AS app, generate_subscripts(apps, 1)::INT AS entry_no
    FROM (SELECT *, json_extract(document, '$.apps.app[*]') AS apps FROM good)
),
failures AS (
    SELECT *, (SELECT min(scraped_at) FROM good g WHERE g.cluster_name = r.cluster_name AND scraped_at >= ended_at)
        AS looked_up_at
    FROM job_runs r
    WHERE run_state = 'failed'
)
SELECT run_id, dag_id, task_id,
       CASE WHEN looked_up_at IS NULL THEN 'no_response' WHEN entry_no IS NULL
           THEN 'not_found' ELSE 'found' END AS status,
       looked_up_at, app ->> 'id' AS app_id, app ->> 'trackingUrl' AS tracking_url
FROM failures f
LEFT JOIN entries e ON e.cluster_name = f.cluster_name AND e.scraped_at = looked_up_at AND (app ->> 'name') = dag_id
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY entry_no) = 1
