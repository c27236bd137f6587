WITH lines AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS comparable
    FROM (
        SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    )
),
repeated AS (
    SELECT comparable, true AS is_repeated FROM lines WHERE comparable != ''
    GROUP BY comparable HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(is_repeated) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_repeated IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN repeated USING (comparable)
GROUP BY doc_id
