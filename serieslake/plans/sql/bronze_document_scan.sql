SELECT * FROM (
    SELECT file_name, pos, data, valor, false AS corrupt FROM file_records
    UNION ALL
    SELECT file_name, -1, NULL, NULL, true FROM files WHERE objects IS NULL AND content <> ''
)
WHERE ends_with(file_name, '.json')
