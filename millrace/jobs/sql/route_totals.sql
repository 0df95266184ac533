SELECT route, topic, partition_id, count(*) AS n_messages, sum(n_events)::BIGINT AS n_events,
    max(msg_offset) AS max_offset
FROM routed GROUP BY ALL
