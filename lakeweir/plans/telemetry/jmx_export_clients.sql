WITH readings AS (
    SELECT *, regexp_extract(
               bean,
               '^kafka\.(consumer|producer):type=([^,]+),client-id=([^,]+)'
                   || '(?:,node-id=([^,]+)|,topic=([^,]+)(?:,partition=([^,]+))?)?$',
               ['role', 'type', 'client', 'node', 'topic', 'part']
           ) AS b, b['type'] = 'app-info' AS is_info
    FROM bean_readings
    WHERE job_name = 'client'
),
labelled AS (
    SELECT *, list_filter(
               [['client_id', b.client], ['host_id', b.node], ['topic', b.topic], ['partition', b.part]],
               lambda pair: pair[2] <> ''
           ) || if(is_info, [[regexp_replace(lower(attribute_name), '[^a-zA-Z0-9:]+', '_', 'g'), text_value]], [])
               AS pairs
    FROM readings
    WHERE b.role = 'consumer' OR b.role = 'producer' AND coalesce(b.part, '') = ''
)
SELECT instance_name, scraped_at,
       regexp_replace(lower(concat_ws('_', 'kafka', b.role, b.type, if(is_info, NULL, attribute_name))),
           '[^a-zA-Z0-9:]+', '_', 'g')
           AS metric,
       CASE WHEN NOT is_info THEN 'gauge' WHEN b.role = 'consumer' THEN 'untyped' ELSE 'counter' END AS kind,
       array_to_string(list_transform(list_sort(pairs), lambda pair: pair[1] || '=' || pair[2]), ',') AS labels,
       if(is_info, 1, number_value) AS value
FROM labelled
WHERE if(is_info, text_value IS NOT NULL, number_value IS NOT NULL)
