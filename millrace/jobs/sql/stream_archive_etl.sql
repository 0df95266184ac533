WITH offsets AS (
    SELECT topic, partition_id, max(msg_offset) AS received_offset,
        max(msg_offset) FILTER (is_routed AND msg_offset > 0) AS processed_offset
    FROM subscribed GROUP BY ALL)
SELECT topic, partition_id, if(is_routed, route, 'rejected') AS outcome, count(*) AS n_messages,
    sum(if(is_routed, n_events, 0))::BIGINT AS n_events, max(msg_offset) AS max_offset, received_offset,
    processed_offset
FROM subscribed JOIN offsets USING (topic, partition_id) GROUP BY ALL
