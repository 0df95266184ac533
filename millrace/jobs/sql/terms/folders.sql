WITH directories AS (
    SELECT folder_path, names[3] AS route, names[9] AS name,
        try_strptime(array_to_string(names[5:8], '/'), '%Y/%m/%d/%H') AT TIME ZONE 'UTC' AS folder_hour
    FROM placed_files
    WHERE is_dir AND regexp_full_match(file_path, '/archive/[^/]+/hourly/\d{4}/\d\d/\d\d/([01]\d|2[0-3])/[^/]+'))
SELECT folder_path, route, name, folder_hour, bool_or(is_marker) AS is_complete,
    min(modified_at) FILTER (is_marker) AS completed_at, max(modified_at) AS last_modified,
    count(*) FILTER (is_data) AS n_data_files, sum(if(is_data, size_bytes, 0))::BIGINT AS data_bytes,
    count(*) FILTER (NOT is_dir) AS n_files, sum(if(is_dir, 0, size_bytes))::BIGINT AS total_bytes
FROM directories JOIN placed_files USING (folder_path) WHERE folder_hour IS NOT NULL GROUP BY ALL
