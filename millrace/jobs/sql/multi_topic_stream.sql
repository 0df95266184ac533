SELECT topic, partition_id, count(msg_offset) AS n_messages, count(msg_key) AS n_keyed,
    coalesce(sum(size), 0)::BIGINT AS payload_bytes, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (SELECT name AS topic, unnest(range(2)) AS partition_id FROM event_topics)
LEFT JOIN messages USING (topic, partition_id) GROUP BY ALL
