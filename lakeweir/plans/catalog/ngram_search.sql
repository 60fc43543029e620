WITH assets AS (
    SELECT * FROM asset_crawls QUALIFY row_number() OVER (PARTITION BY urn ORDER BY crawled_at DESC, recipe DESC) = 1
),
texts AS (
    SELECT urn, NULL AS query_text, description AS text FROM assets
    UNION ALL
    SELECT NULL, text, text
    FROM (SELECT unnest(['ship', 'refund ledger', 'Order', 'ware-house', '주문', '고객 정산', 'x']) AS text)
),
words AS (
    SELECT urn, query_text, unnest(regexp_extract_all(text, '[\pL\p{Nd}]+')) AS word FROM texts
),
grams AS (
    SELECT urn, query_text, unnest(
        list_transform(range(1, len(word)), lambda i: word[i:i + 1])
            || list_transform(range(1, len(word) - 1), lambda i: word[i:i + 2])
    ) AS gram
    FROM words
),
wanted AS (
    SELECT *, count(*) OVER (PARTITION BY query_text)::INT AS query_grams
    FROM (SELECT DISTINCT query_text, gram FROM grams WHERE query_text IS NOT NULL)
)
SELECT query_text, row_number() OVER (PARTITION BY query_text ORDER BY count(DISTINCT gram) DESC, urn)::INT AS rank_no,
       urn, count(DISTINCT gram)::INT AS matched_grams, query_grams
FROM wanted JOIN (SELECT urn, gram FROM grams WHERE urn IS NOT NULL) USING (gram)
GROUP BY query_text, query_grams, urn
QUALIFY rank_no <= 10
