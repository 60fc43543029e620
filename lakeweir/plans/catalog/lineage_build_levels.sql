WITH RECURSIVE assets AS (
    SELECT * FROM asset_crawls QUALIFY row_number() OVER (PARTITION BY urn ORDER BY crawled_at DESC, recipe DESC) = 1
),
edges AS (
    SELECT DISTINCT src, dst
    FROM (SELECT unnest(upstreams) AS src, urn AS dst FROM assets)
    WHERE src <> dst AND src IN (SELECT urn FROM assets)
),
reach(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
),
looped AS (
    SELECT DISTINCT dst FROM reach WHERE src IN (SELECT src FROM reach WHERE src = dst)
),
walks(urn, level) AS (
    SELECT urn, 0 FROM assets WHERE urn NOT IN (FROM looped)
    UNION
    SELECT dst, level + 1 FROM walks JOIN edges ON src = urn WHERE dst NOT IN (FROM looped)
)
SELECT urn, (SELECT count(*) FROM edges WHERE dst = urn)::INT AS direct_upstreams, urn IN (FROM looped) AS blocked,
       (SELECT max(level) FROM walks w WHERE w.urn = a.urn) AS build_level
FROM assets a
