WITH readings AS (
    SELECT *, regexp_extract(bean, '^Hadoop:service=([^,]*),name=([^,]*)(.*)$', ['role', 'name', 'sub']) AS b,
           lower(regexp_replace(attribute_name, '([^A-Z_])([A-Z])', '\1_\2', 'g')) AS attribute
    FROM bean_readings
    WHERE number_value IS NOT NULL
        AND regexp_full_match(bean, 'Hadoop:service=[^,]*,name=([^,]*|MetricsSystem,sub=[^,]*)')
)
SELECT instance_name, scraped_at,
       regexp_replace('hadoop_' || rule[1] || '_' || attribute, '[^a-zA-Z0-9:]+', '_', 'g') AS metric,
       'gauge' AS kind, rule[2] || 'role=' || b.role || ',service=HDFS' || rule[3] AS labels, number_value AS value
FROM (
    SELECT *, CASE WHEN b.name = 'JvmMetrics' THEN ['jvm', '', ',type=jvm']
                   WHEN b.name SIMILAR TO 'RpcActivityForPort\d+' THEN ['rpc', 'port=' || b.name[19:] || ',', '']
                   WHEN b.sub <> '' THEN ['metrics_system', 'kind=MetricsSystem,', b.sub]
                   ELSE [b.name, 'component=' || b.name || ',', '']
              END AS rule
    FROM readings
)
WHERE (b.role IN ('NameNode', 'DataNode') OR b.name = 'JvmMetrics' OR b.name LIKE 'RpcActivityForPort%')
  AND b.name NOT IN ('UgiMetrics', 'RetryCache.NameNodeRetryCache') AND b.name NOT LIKE 'RpcDetailedActivity%'
