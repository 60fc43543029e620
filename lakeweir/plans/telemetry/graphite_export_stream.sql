WITH lines AS (
    SELECT split_part(raw_line, ' ', 1) AS path, try_cast(split_part(raw_line, ' ', 2) AS DOUBLE) AS value,
           try_cast(split_part(raw_line, ' ', 3) AS BIGINT) AS seconds
    FROM graphite_lines
    WHERE regexp_full_match(raw_line, '\S+ -?\d+(\.\d+)?([eE][-+]?\d+)? \d{1,10}') AND isfinite(value)
),
sources AS (
    SELECT 'driver' AS role, [
        'BlockManager', 'CodeGenerator', 'DAGScheduler', 'LiveListenerBus', 'appStatus', 'spark.streaming', 'JVMCPU',
        'executor', 'ExecutorMetrics', 'ExecutorAllocationManager'
    ] AS names
    UNION ALL
    SELECT 'executor', ['executor', 'ExecutorMetrics', 'JVMCPU', 'NettyBlockTransfer', 'CodeGenerator']
),
rules AS (
    SELECT role, place, 'spark_' || role || '_' || replace(name, '.', '_') AS metric,
           '^(?:dev|prod)\.(.*)\.' || if(role = 'driver', 'driver()', '(\d+)') || '\.' || regexp_escape(name)
               || '\.(.*)$'
               AS pattern
    FROM (SELECT role, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM sources)
),
named AS (
    SELECT path, metric, regexp_extract(path, pattern, 1) AS app_name,
           nullif(regexp_extract(path, pattern, 2), '') AS executor_num, regexp_extract(path, pattern, 3) AS field
    FROM (SELECT DISTINCT path FROM lines) JOIN rules ON regexp_matches(path, pattern)
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY role, place) = 1
)
SELECT path, to_timestamp(seconds // 15 * 15) AS step_start, metric, split_part(path, '.', 1) AS env, app_name,
       executor_num, field, 'graphite_exporter' AS job_name, value
FROM lines JOIN named USING (path)
QUALIFY row_number() OVER (PARTITION BY path, step_start ORDER BY seconds DESC, value DESC) = 1
