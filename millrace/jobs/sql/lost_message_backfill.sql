WITH recorded AS (
    SELECT topic, partition_id, msg_offset, bool_or(is_confirmed) AS ok
    FROM records WHERE client_id = 'archiver' GROUP BY ALL)
SELECT topic, partition_id, msg_offset, if(ok IS NULL, 'never_written', 'failed_write') AS cause, route, hour_label,
    n_events
FROM routed JOIN archiver_offsets USING (topic, partition_id) LEFT JOIN recorded USING (topic, partition_id, msg_offset)
WHERE msg_offset <= processed_offset AND ok IS NOT TRUE
