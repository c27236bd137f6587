WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
starts AS (
    SELECT doc_id, item_id, len(words) AS n_words, unnest(range(len(words))) AS start,
           unnest([words[place + 1 : place + 13] FOR place IN range(len(words))]) AS onward
    FROM texts
),
windows AS (SELECT item_id, onward AS phrase FROM starts WHERE doc_id IS NULL AND len(onward) = least(n_words, 13)),
hits AS (
    SELECT doc_id, windows.item_id, unnest(range(start, start + size)) AS place
    FROM starts, (SELECT DISTINCT len(phrase) AS size FROM windows), windows
    WHERE doc_id IS NOT NULL AND len(onward) >= size AND onward[:size] = phrase
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
