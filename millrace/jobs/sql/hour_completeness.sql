SELECT route, hour_label, count(*) AS n_messages, count(*) FILTER (is_pending) AS n_pending,
    count(DISTINCT (topic, partition_id)) FILTER (is_pending) AS n_blocking, NOT bool_or(is_pending) AS is_ready
FROM (
    SELECT *, coalesce(msg_offset > processed_offset, true) AS is_pending
    FROM routed LEFT JOIN archiver_offsets USING (topic, partition_id))
GROUP BY ALL
