WITH beans AS (
    SELECT *, split_part(bean, ':', 1) AS domain, string_split(bean[len(domain) + 2:], ',') AS properties,
           list_sort(list_transform(properties, lambda property: split_part(property, '=', 1))) AS names,
           domain = 'Hadoop' AND names = ['name', 'service'] AS is_hadoop_source
    FROM (SELECT instance_name, bean, count(*) AS readings FROM bean_readings GROUP BY ALL)
)
SELECT instance_name, bean,
       CASE WHEN NOT contains(bean, ':') THEN 'not_allowed'
            WHEN domain = 'kafka.admin.client'
              OR domain = 'kafka.server' AND names = ['type']
              OR domain LIKE 'kafka.%' AND list_contains(properties, 'type=kafka-metrics-count')
              OR domain = 'kafka.producer' AND names = ['id', 'type']
              OR domain = 'kafka.consumer' AND names = ['client-id', 'type']
              OR is_hadoop_source AND regexp_matches(bean, '[:,]name=RpcDetailedActivity') THEN 'denied'
            WHEN domain LIKE 'kafka.%' OR domain = 'debezium.mysql'
              OR is_hadoop_source AND list_has_any(properties, ['service=NameNode', 'name=JvmMetrics']) THEN 'kept'
            ELSE 'not_allowed'
       END AS verdict,
       readings
FROM beans
