SELECT topic, partition_id, min(msg_offset) AS earliest_offset, max(msg_offset) + 1 AS log_end, count(*) AS n_messages,
    min(n_rows) - count(*) AS n_repeats, sum(size)::BIGINT AS payload_bytes, min(ts) AS min_ts, max(ts) AS max_ts
FROM messages
JOIN (SELECT topic, partition_id, count(*) AS n_rows FROM message_log GROUP BY ALL) USING (topic, partition_id)
GROUP BY ALL
