WITH texts AS (
    SELECT doc_id, text, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER AS number
    FROM texts
),
ahead AS (
    SELECT doc_id, number,
           list(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')) OVER three AS contents,
           list(number) OVER three AS numbers
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
runs AS (
    SELECT doc_id, number, contents[1:n] AS run, numbers[1:n] AS covered
    FROM ahead JOIN (VALUES (1), (2), (3)) AS lengths(n) ON n <= len(contents)
),
repeats AS (
    SELECT doc_id, covered
    FROM runs
    WHERE len(run) = 3 OR strlen(array_to_string(run, '')) >= 50
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(covered) AS number, true AS gone FROM repeats
),
outcomes AS (
    SELECT doc_id,
           count(gone) AS n_removed,
           coalesce(list(number ORDER BY number) FILTER (gone), []) AS removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS rest
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id,
       CASE WHEN texts.text != '' THEN len(parts) ELSE 0 END AS n_lines,
       n_removed,
       removed_lines,
       CASE WHEN texts.text IS NOT NULL THEN rest END AS text
FROM texts JOIN outcomes USING (doc_id)
