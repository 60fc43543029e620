WITH good AS (
    SELECT DISTINCT cluster_name, scraped_at, try_cast(body AS JSON) AS document
    FROM yarn_responses
    WHERE api_path = '/ws/v1/cluster/apps' AND http_status = 200 AND json_type(document) = 'OBJECT'
),
entries AS (
    SELECT cluster_name, scraped_at, unnest(apps) AS app, generate_subscripts(apps, 1)::INT AS entry_no
    FROM (SELECT *, json_extract(document, '$.apps.app[*]') AS apps FROM good)
)
SELECT cluster_name, scraped_at, app ->> 'name' AS app_name, count(*) AS running_apps
FROM entries
WHERE (app ->> 'state') = 'RUNNING' AND app_name IN ('notebook', 'sql_gateway', 'store_changes_to_bronze')
GROUP BY ALL
