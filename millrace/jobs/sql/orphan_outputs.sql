SELECT folder_path, route, folder_hour, n_files, total_bytes, last_modified,
    coalesce(last_modified + INTERVAL 1 HOUR <= (SELECT max(modified_at) FROM archive_files), false) AS deletable
FROM folders WHERE NOT is_complete
