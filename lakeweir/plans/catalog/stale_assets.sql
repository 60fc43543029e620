WITH seen AS (
    SELECT DISTINCT recipe, urn, crawled_at FROM asset_crawls
),
crawls AS (
    SELECT *, lead(crawled_at) OVER (PARTITION BY recipe ORDER BY crawled_at) AS next_crawl
    FROM (SELECT DISTINCT recipe, crawled_at FROM seen)
)
SELECT s.recipe, s.urn, c.next_crawl AS removed_at, s.crawled_at AS last_seen,
       (SELECT min(crawled_at) FROM seen l WHERE l.recipe = s.recipe AND l.urn = s.urn AND l.crawled_at > c.next_crawl)
           AS returned_at
FROM seen s JOIN crawls c USING (recipe, crawled_at)
WHERE c.next_crawl IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM seen n WHERE n.recipe = s.recipe AND n.urn = s.urn AND n.crawled_at = c.next_crawl)
