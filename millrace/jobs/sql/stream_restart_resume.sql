WITH starts AS (
    SELECT topic, partition_id, received_offset AS old_received, processed_offset AS old_processed,
        if(old_received IS NULL, earliest_offset, least(old_received, old_processed)) AS wanted,
        if(wanted BETWEEN earliest_offset AND log_end, wanted, log_end) AS start_offset
    FROM ranges LEFT JOIN archiver_offsets USING (topic, partition_id)),
marked AS (
    SELECT *, msg_offset >= start_offset AS is_read, is_read AND is_routed AS is_archived
    FROM starts JOIN subscribed USING (topic, partition_id))
SELECT topic, partition_id, start_offset, count(*) FILTER (is_read) AS n_read,
    count(*) FILTER (is_archived) AS n_archived,
    count(*) FILTER (is_archived AND msg_offset <= old_processed) AS n_replayed,
    coalesce(max(msg_offset) FILTER (is_read), min(old_received)) AS received_offset,
    coalesce(max(msg_offset) FILTER (is_archived AND msg_offset > coalesce(old_processed, 0)), min(old_processed))
        AS processed_offset
FROM marked GROUP BY ALL
