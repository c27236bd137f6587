WITH readers AS (SELECT file_name, count(*) AS readers FROM series_files GROUP BY file_name),
dated AS (SELECT *, try_cast(regexp_extract(file_name, '(\d{4})\.json$', 1) AS INT) AS ano FROM files)
SELECT file_name, coalesce(readers, 0) AS reader_count,
       CASE WHEN NOT ends_with(file_name, '.json') THEN 'ignored' WHEN readers IS NULL THEN 'orphan'
            WHEN readers > 1 THEN 'shared' WHEN file_name IN (SELECT file_name FROM series_years) THEN 'regular'
            ELSE 'stray' END AS finding,
       objects IS NULL AS corrupt, ano,
       CASE WHEN objects IS NOT NULL AND ano IS NOT NULL
            THEN (SELECT count(*) FROM file_records r WHERE r.file_name = dated.file_name AND year(day) <> dated.ano)
       END AS other_year_records
FROM dated LEFT JOIN readers USING (file_name)
