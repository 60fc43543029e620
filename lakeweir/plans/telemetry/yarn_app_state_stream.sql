WITH good AS (
    SELECT DISTINCT cluster_name, scraped_at, try_cast(body AS JSON) AS document
    FROM yarn_responses
    WHERE api_path = '/ws/v1/cluster/apps' AND http_status = 200 AND json_type(document) = 'OBJECT'
),
entries AS (
    SELECT cluster_name, scraped_at, unnest(apps) AS app, generate_subscripts(apps, 1)::INT AS entry_no
    FROM (SELECT *, json_extract(document, '$.apps.app[*]') AS apps FROM good)
),
listed AS (
    SELECT *, app ->> 'id' AS app_id
    FROM entries
    WHERE app_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cluster_name, scraped_at, app_id ORDER BY entry_no) = 1
)
SELECT cluster_name, app_id, app ->> 'name' AS app_name, app ->> 'state' AS state,
       app ->> 'finalStatus' AS final_status,
       (app ->> 'elapsedTime')::BIGINT AS elapsed_ms, app ->> 'trackingUrl' AS tracking_url,
       min(scraped_at) OVER application AS first_seen, max(scraped_at) OVER application AS last_seen,
       count(*) OVER application AS sightings
FROM listed
WINDOW application AS (PARTITION BY cluster_name, app_id)
QUALIFY scraped_at = last_seen
