SELECT topic, partition_id, min(msg_offset) AS earliest_offset, max(msg_offset) + 1 AS log_end
FROM message_log GROUP BY ALL
