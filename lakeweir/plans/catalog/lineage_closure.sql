WITH RECURSIVE assets AS (
    SELECT * FROM asset_crawls QUALIFY row_number() OVER (PARTITION BY urn ORDER BY crawled_at DESC, recipe DESC) = 1
),
edges AS (
    SELECT DISTINCT src, dst FROM (SELECT unnest(upstreams) AS src, urn AS dst FROM assets) WHERE src <> dst
),
paths(src, dst, hops) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.src, e.dst, p.hops + 1
    FROM paths p JOIN edges e ON e.src = p.dst
    WHERE e.dst <> p.src AND NOT EXISTS (SELECT 1
    FROM recurring.paths known WHERE known.src = p.src AND known.dst = e.dst)
)
SELECT src AS upstream_urn, dst AS downstream_urn, hops FROM paths
