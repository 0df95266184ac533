WITH got AS (SELECT client_id, topic, partition_id, msg_offset, count(*) AS n FROM deliveries GROUP BY ALL),
spans AS (
    SELECT client_id, topic, partition_id, sum(n)::BIGINT AS n_deliveries, count(*) AS n_offsets,
        count(*) FILTER (n > 1) AS n_redelivered, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM got GROUP BY ALL),
skipped AS (
    SELECT client_id, topic, partition_id, msg_offset FROM spans JOIN messages USING (topic, partition_id)
    WHERE msg_offset BETWEEN first_offset AND last_offset
    EXCEPT SELECT client_id, topic, partition_id, msg_offset FROM got)
SELECT spans.*, count(msg_offset) AS n_skipped, min(msg_offset) AS first_skipped
FROM spans LEFT JOIN skipped USING (client_id, topic, partition_id) GROUP BY ALL
