WITH lines AS (
    SELECT split_part(raw_line, ' ', 1) AS path, try_cast(split_part(raw_line, ' ', 2) AS DOUBLE) AS value,
           try_cast(split_part(raw_line, ' ', 3) AS BIGINT) AS seconds
    FROM graphite_lines
    WHERE regexp_full_match(raw_line, '\S+ -?\d+(\.\d+)?([eE][-+]?\d+)? \d{1,10}') AND isfinite(value)
),
increases AS (
    SELECT regexp_extract(path, '^(.*)\.(\d+)\.executor\.(runTime|jvmGCTime)\.count$',
               ['app_name', 'executor', 'timer'])
               AS piece,
           if(value < lag(value) OVER series, value, value - lag(value) OVER series) AS increase
    FROM (SELECT path, seconds, max(value) AS value FROM lines GROUP BY ALL)
    WINDOW series AS (PARTITION BY path ORDER BY seconds)
)
SELECT piece.app_name, count(DISTINCT piece.executor) AS executors,
       coalesce(sum(increase) FILTER (piece.timer = 'runTime'), 0) AS run_ms,
       coalesce(sum(increase) FILTER (piece.timer = 'jvmGCTime'), 0) AS gc_ms, gc_ms / nullif(run_ms, 0) AS gc_share
FROM increases
WHERE piece.timer <> ''
GROUP BY piece.app_name
