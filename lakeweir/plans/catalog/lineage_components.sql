WITH RECURSIVE assets AS (
    SELECT * FROM asset_crawls QUALIFY row_number() OVER (PARTITION BY urn ORDER BY crawled_at DESC, recipe DESC) = 1
),
edges AS (
    SELECT DISTINCT src, dst FROM (SELECT unnest(upstreams) AS src, urn AS dst FROM assets) WHERE src <> dst
),
links AS (
    SELECT src, dst FROM edges UNION SELECT dst, src FROM edges
),
labels(urn, component) USING KEY (urn) AS (
    SELECT urn, urn FROM (SELECT urn FROM assets UNION SELECT src FROM edges)
    UNION ALL
    SELECT dst, min(changed.component)
    FROM labels changed JOIN links ON src = changed.urn JOIN recurring.labels known ON known.urn = dst
    WHERE changed.component < known.component
    GROUP BY dst
)
SELECT urn, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
