WITH assets AS (
    SELECT * FROM asset_crawls QUALIFY row_number() OVER (PARTITION BY urn ORDER BY crawled_at DESC, recipe DESC) = 1
),
prefixes AS (
    SELECT pieces, generate_subscripts(pieces, 1)::INT AS depth
    FROM (SELECT regexp_extract_all(browse_path, '[^/]+') AS pieces FROM assets)
),
folders AS (
    SELECT '/' || array_to_string(pieces[:depth], '/') AS folder, depth,
           CASE WHEN depth > 1 THEN '/' || array_to_string(pieces[:depth - 1], '/') END AS parent,
           count(*) AS assets, count(*) FILTER (depth = len(pieces)) AS direct_assets
    FROM prefixes
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM folders child WHERE child.parent = f.folder) AS subfolders
FROM folders f
