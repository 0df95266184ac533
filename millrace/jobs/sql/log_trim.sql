WITH slowest AS (
    SELECT topic, partition_id, client_id AS slowest_client, processed_offset AS safe_offset FROM stored
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY processed_offset NULLS FIRST, client_id) = 1)
SELECT topic, partition_id, slowest_client, safe_offset, count(*) FILTER (msg_offset < safe_offset) AS n_removed,
    sum(if(msg_offset < safe_offset, size, 0))::BIGINT AS bytes_removed,
    count(*) FILTER (coalesce(msg_offset >= safe_offset, true)) AS n_kept
FROM messages LEFT JOIN slowest USING (topic, partition_id) GROUP BY ALL
