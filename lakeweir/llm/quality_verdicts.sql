WITH split AS (
    SELECT
        doc_id,
        source AS host,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
windows AS (
    SELECT
        doc_id,
        unnest(range(len(words) - 4)) AS place,
        unnest(list_transform(range(len(words) - 4), lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS five
    FROM split
),
repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id
),
judged AS (
    SELECT
        doc_id,
        host,
        len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        n_symbols,
        len(lines) AS n_lines,
        n_lines - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        concat_ws(
            ',',
            if(100 * n_symbols > 10 * n_words, 'many_symbols', NULL),
            if(word_chars NOT BETWEEN 2 * n_words AND 20 * n_words, 'odd_word_length', NULL),
            if(100 * n_dup_lines > 50 * n_lines, 'repeated_lines', NULL),
            if(100 * n_repeat_words > 20 * n_words, 'repetitive', NULL),
            if(n_words < 10, 'too_short', NULL)
        ) AS failed_rules
    FROM split LEFT JOIN covered USING (doc_id)
),
hosts AS (
    SELECT host, count(*) AS n_docs, count_if(failed_rules <> '') AS n_failed
    FROM judged
    WHERE host IS NOT NULL
    GROUP BY host
),
prior AS (
    SELECT
        avg(n_failed / n_docs) AS mean,
        (var_samp(n_failed / n_docs) / (mean * (1 - mean)) - avg(1 / n_docs)) / (1 - avg(1 / n_docs)) AS correlation,
        if(isfinite(correlation) AND correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength
    FROM hosts
),
rates AS (
    SELECT host, round((n_failed + mean * strength) / (n_docs + strength), 9) AS host_rate FROM hosts, prior
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    failed_rules = '' AND coalesce(host_rate <= 0.5, true) AS kept,
    n_lines, failed_rules, host, host_rate,
    coalesce(host_rate > 0.5, false) AS host_rejected
FROM judged LEFT JOIN rates USING (host)
