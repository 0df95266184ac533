WITH handed AS (
    SELECT folder_path, count(DISTINCT (topic, partition_id, msg_offset)) AS n_messages
    FROM batch_records GROUP BY ALL),
written AS (SELECT folder_path, count(*) AS n FROM folder_rows GROUP BY ALL)
SELECT folder_path, n_messages, coalesce(n, 0) AS n_written,
    CASE WHEN is_complete IS NULL THEN 'absent' WHEN NOT is_complete THEN 'incomplete'
        WHEN n_written < n_messages THEN 'short' WHEN n_written > n_messages THEN 'surplus' ELSE 'ok' END AS verdict
FROM handed LEFT JOIN written USING (folder_path) LEFT JOIN folders USING (folder_path)
