WITH good AS (
    SELECT DISTINCT cluster_name, scraped_at, try_cast(body AS JSON) AS document
    FROM yarn_responses
    WHERE api_path = '/ws/v1/cluster/apps' AND http_status = 200 AND json_type(document) = 'OBJECT'
),
entries AS (
    SELECT cluster_name, scraped_at, unnest(apps) AS app, generate_subscripts(apps, 1)::INT AS entry_no
    FROM (SELECT *, json_extract(document, '$.apps.app[*]') AS apps FROM good)
)
SELECT cluster_name, scraped_at, entry_no, 'yarn_running_apps_info' AS metric, 'gauge' AS kind, app ->> 'id' AS app_id,
       app ->> 'user' AS user_name, app ->> 'name' AS app_name, app ->> 'launchTime' AS launch_time,
       app ->> 'elapsedTime' AS elapsed_time, app ->> 'state' AS state, app ->> 'finalStatus' AS final_status,
       app ->> 'masterNodeId' AS master_node_id, 1::DOUBLE AS value
FROM entries
WHERE state = 'RUNNING'
