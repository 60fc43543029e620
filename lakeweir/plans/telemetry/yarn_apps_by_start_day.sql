WITH good AS (
    SELECT DISTINCT cluster_name, scraped_at, try_cast(body AS JSON) AS document
    FROM yarn_responses
    WHERE api_path = '/ws/v1/cluster/apps' AND http_status = 200 AND json_type(document) = 'OBJECT'
),
entries AS (
    SELECT cluster_name, scraped_at, unnest(apps) AS app, generate_subscripts(apps, 1)::INT AS entry_no
    FROM (SELECT *, json_extract(document, '$.apps.app[*]') AS apps FROM good)
),
latest AS (
    SELECT *, app ->> 'id' AS app_id, (app ->> 'startedTime')::BIGINT AS started
    FROM entries
    WHERE app_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cluster_name, app_id ORDER BY scraped_at DESC, entry_no) = 1
)
SELECT cluster_name, app_id, epoch_ms(started + 300000)::DATE AS report_day,
       epoch_ms(started) AT TIME ZONE 'UTC' AS started_at, app ->> 'name' AS app_name, app ->> 'state' AS state,
       app ->> 'finalStatus' AS final_status
FROM latest
WHERE started > 0
