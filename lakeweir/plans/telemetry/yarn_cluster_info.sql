WITH good AS (
    SELECT DISTINCT cluster_name, scraped_at, try_cast(body AS JSON) AS document
    FROM yarn_responses
    WHERE api_path = '/ws/v1/cluster/info' AND http_status = 200 AND json_type(document) = 'OBJECT'
)
SELECT cluster_name, scraped_at, 'yarn_cluster_info' AS metric, 'gauge' AS kind, info ->> 'id' AS cluster_id,
       info ->> 'state' AS state, info ->> 'haState' AS ha_state,
       info ->> 'resourceManagerVersion' AS resource_manager_version,
       info ->> 'resourceManagerBuildVersion' AS resource_manager_build_version,
       info ->> 'hadoopVersion' AS hadoop_version, info ->> 'hadoopBuildVersion' AS hadoop_build_version,
       1::DOUBLE AS value
FROM (SELECT *, document -> 'clusterInfo' AS info FROM good)
WHERE json_type(info) = 'OBJECT'
