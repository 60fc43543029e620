WITH readings AS (
    SELECT *, regexp_extract(bean, '^kafka\.(\w+):type=([^,]+),name=([^,]+)$', ['domain', 'type', 'name']) AS b,
           b['domain'] || ':' || b['type'] AS source
    FROM bean_readings
    WHERE job_name = 'controller' AND number_value IS NOT NULL
),
named AS (
    SELECT *, CASE
        WHEN attribute_name = 'Value' THEN CASE
            WHEN source = 'controller:KafkaController' AND b.name = 'ActiveControllerCount'
                THEN 'kafka_controller_' || b.name
            WHEN source = 'server:MetadataQuorum' OR b.domain = 'metadata'
                THEN concat_ws('_', 'kafka', b.domain, b.type, b.name)
            WHEN source = 'raft:raft-metrics' THEN 'kafka_raft_metrics_' || b.name
        END
        WHEN attribute_name IN ('Count', 'OneMinuteRate') AND source = 'controller:ControllerEventManager'
            THEN 'kafka_controller_eventmanager_' || b.name
        WHEN attribute_name = 'HeapMemoryUsage.used' AND bean = 'java.lang:type=Memory' THEN 'java_memory_heap_used'
    END AS name
    FROM readings
)
SELECT instance_name, scraped_at, attribute_name, regexp_replace(lower(name), '[^a-zA-Z0-9:]+', '_', 'g') AS metric,
       'gauge' AS kind, number_value AS value
FROM named
WHERE name IS NOT NULL
