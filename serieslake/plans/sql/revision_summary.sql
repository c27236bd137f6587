WITH revisions AS (
    SELECT chave, last(value ORDER BY received_at, record_id) - first(value ORDER BY received_at, record_id) AS revision
    FROM measurements GROUP BY chave, day
)
SELECT chave, count(*) AS date_count, count(*) FILTER (revision <> 0) AS revised_count,
       avg(revision) FILTER (revision <> 0) AS mean_revision,
       avg(abs(revision)) FILTER (revision <> 0) AS mean_abs_revision,
       max(abs(revision)) FILTER (revision <> 0) AS max_abs_revision
FROM revisions
GROUP BY chave
