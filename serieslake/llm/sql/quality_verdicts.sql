WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           count(*) OVER (PARTITION BY source) AS host_documents
    FROM documents
),
repeats AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(len(words) - 4)) AS start,
               unnest([words[place + 1 : place + 5] FOR place IN range(len(words) - 4)]) AS phrase
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS repeat_words FROM repeats, range(5) steps(step) GROUP BY doc_id
),
lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, line_words) AS holders,
           holders > 20 OR holders >= 3 AND holders > 0.3::DOUBLE * host_documents AS is_boilerplate
    FROM (
        SELECT *, regexp_extract_all(
                      translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789', 'abcdefghijklmnopqrstuvwxyz000000000'),
                      '[^\x20\x09-\x0D]+'
                  ) AS line_words
        FROM (SELECT doc_id, source, host_documents, unnest(string_split(body, chr(10))) AS line FROM texts)
    )
    WHERE len(line_words) > 0
),
line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (is_boilerplate) AS removed,
           coalesce(sum(len(line_words)) FILTER (NOT is_boilerplate), 0) AS kept_words
    FROM lines GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           coalesce(removed, 0) AS n_removed_lines,
           n_removed_lines > 0 AND kept_words < greatest(10, 0.2::DOUBLE * n_words) AS depleted
    FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN line_totals USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, depleted), NOT base_failed AND NOT depleted AS kept, n_removed_lines, depleted
FROM measured
