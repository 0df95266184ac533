SELECT topic, partition_id, processed_offset AS old_offset,
    CASE WHEN processed_offset IS NULL THEN 'new' WHEN processed_offset + 1 < min(msg_offset) THEN 'expired'
        WHEN processed_offset > max(msg_offset) THEN 'ahead' ELSE 'ok' END AS status,
    count(*) FILTER (is_routed AND coalesce(msg_offset > processed_offset, true)) AS n_archived,
    count(*) FILTER (NOT is_routed AND coalesce(msg_offset > processed_offset, true)) AS n_rejected,
    greatest(max(msg_offset), processed_offset) AS new_offset
FROM subscribed LEFT JOIN archiver_offsets USING (topic, partition_id) GROUP BY topic, partition_id, processed_offset
