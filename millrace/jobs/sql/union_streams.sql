SELECT client_id, topic, partition_id, count(*) AS n_records,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes, max(msg_offset) AS max_offset
FROM listed JOIN message_log USING (topic)
WHERE partition_count IS NULL OR (partition_id >= 0 AND partition_id < partition_count) GROUP BY ALL
