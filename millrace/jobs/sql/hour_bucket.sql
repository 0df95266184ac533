SELECT topic, hour_label, count(*) AS n_messages, sum(size)::BIGINT AS payload_bytes FROM messages GROUP BY ALL
