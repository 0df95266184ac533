SELECT time_bucket(INTERVAL 20 SECONDS, ts) AS batch_start,
    (row_number() OVER (PARTITION BY batch_start ORDER BY topic, partition_id, msg_offset))::INT AS line_no,
    topic, partition_id, msg_offset, key_hex, size AS payload_bytes,
    count(*) OVER (PARTITION BY batch_start) > 10 AS has_more
FROM messages WHERE ts IS NOT NULL AND topic IN (FROM event_topics) QUALIFY line_no <= 10
