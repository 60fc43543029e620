WITH assets AS (
    SELECT * FROM asset_crawls QUALIFY row_number() OVER (PARTITION BY urn ORDER BY crawled_at DESC, recipe DESC) = 1
),
texts AS (
    SELECT urn, description AS text FROM assets
),
words AS (
    SELECT urn, unnest(regexp_extract_all(text, '[\pL\p{Nd}]+')) AS word FROM texts
),
grams AS (
    SELECT urn, unnest(
        list_transform(range(1, len(word)), lambda i: word[i:i + 1])
            || list_transform(range(1, len(word) - 1), lambda i: word[i:i + 2])
    ) AS gram
    FROM words
)
SELECT gram, count(DISTINCT urn) AS assets, count(*) AS occurrences FROM grams GROUP BY ALL
