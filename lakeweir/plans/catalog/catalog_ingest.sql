WITH seen AS (
    SELECT *, lower(database_name || '.' || table_name) AS qualified,
           max(crawled_at) OVER (PARTITION BY recipe) AS last_crawl
    FROM asset_crawls
)
SELECT recipe, urn, platform, table_name, description, min(crawled_at) OVER (PARTITION BY recipe, urn) AS first_seen,
       crawled_at AS last_seen, last_crawl > crawled_at AS removed
FROM seen
WHERE CASE platform
    WHEN 'mysql' THEN lower(database_name) IN ('store', 'analytics')
        AND regexp_matches(qualified, '^(store.svc_|store.mart_|analytics.)')
        AND NOT regexp_matches(qualified, '^(.*_backup|.*_temp)')
    WHEN 'glue' THEN regexp_matches(lower(database_name), '^.*_gold') AND NOT regexp_matches(qualified, '^.*__dbt_tmp$')
    ELSE true
END
QUALIFY row_number() OVER (PARTITION BY recipe, urn ORDER BY crawled_at DESC) = 1
