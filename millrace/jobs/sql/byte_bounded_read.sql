SELECT client_id, topic, partition_id, msg_offset, size AS payload_bytes,
    (sum(size) OVER by_offset)::BIGINT AS running_bytes
FROM readers LEFT JOIN stored USING (client_id, topic, partition_id) JOIN messages USING (topic, partition_id)
WHERE fetch_size_bytes > 0 AND coalesce(msg_offset > processed_offset, true)
WINDOW by_offset AS (PARTITION BY client_id, topic, partition_id ORDER BY msg_offset)
QUALIFY running_bytes <= fetch_size_bytes OR row_number() OVER by_offset = 1
