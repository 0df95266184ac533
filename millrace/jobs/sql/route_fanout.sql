SELECT topic, route, CASE WHEN route = topic THEN 'home' WHEN is_routed THEN 'moved' ELSE 'dropped' END AS disposition,
    count(*) AS n_messages, sum(n_events)::BIGINT AS n_events, sum(size)::BIGINT AS payload_bytes
FROM subscribed WHERE status = 'ok' GROUP BY ALL
