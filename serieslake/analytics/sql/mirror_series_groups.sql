WITH RECURSIVE holders AS (
    SELECT chave, content FROM series_years JOIN files USING (file_name) WHERE record_count >= 12
),
linked AS (SELECT DISTINCT a.chave AS one, b.chave AS other FROM holders a JOIN holders b USING (content)),
reached AS (
    SELECT chave, chave AS member FROM series_registry
    UNION
    SELECT chave, other FROM reached JOIN linked ON one = member
)
SELECT chave, min(member) AS mirror_of, count(*) AS group_size FROM reached GROUP BY chave
