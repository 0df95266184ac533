SELECT min(file_path) AS file_path, first(row_no ORDER BY file_path, row_no) AS row_no, event_type,
    len(items)::INT AS n_events, count(*) AS n_copies, count(DISTINCT folder_path) AS n_folders
FROM committed GROUP BY event_type, items
