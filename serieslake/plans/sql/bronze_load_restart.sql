SELECT file_name, false AS landed, record_count FROM files
UNION ALL
SELECT file_name, true, record_count FROM new_files
