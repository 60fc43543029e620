WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html FROM pages
),
grouped AS (
    SELECT *, sha1(html) AS digits, max(page_id) OVER (PARTITION BY html) AS original FROM payloads
)
SELECT
    page_id,
    strlen(html) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + ((('0x' || substr(digits, 1 + i // 8 * 10, 10))::BIGINT >> (35 - i % 8 * 5)) & 31)
    ]), '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM grouped
