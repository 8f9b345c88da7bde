WITH texts AS (
    SELECT doc_id,
           coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place,
           word = lag(word) OVER in_order AS echoes,
           list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT *, len(eight) = 8 AND count(*) OVER (PARTITION BY doc_id, eight) > 1 AS repeated
    FROM windows
),
covered AS (
    SELECT doc_id, echoes,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS in_repeat
    FROM repeats
),
counted AS (
    SELECT doc_id, count(*) FILTER (echoes) AS echoes, count(*) FILTER (in_repeat) AS in_repeats
    FROM covered
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(in_repeats, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND 2 * n_dup_lines <= len(lines)
           AND 3 * echoes <= n_words
           AND 5 * n_symbols <= n_words
           AND 5 * len(regexp_extract_all(whole, '[A-Z]')) <= 2 * word_chars
           AND 2 * len(regexp_extract_all(whole, '[0-9[:punct:]]')) <= word_chars
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM texts LEFT JOIN counted USING (doc_id)
