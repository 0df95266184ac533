SELECT client_id, topic, partition_id, processed_offset, log_end,
    if(processed_offset >= log_end, 0, log_end - 1 - processed_offset) AS offset_lag,
    count(*) FILTER (is_pending) AS n_pending, sum(if(is_pending, size, 0))::BIGINT AS pending_bytes,
    min(ts) FILTER (is_pending) AS oldest_pending_ts
FROM (
    SELECT *, coalesce(msg_offset > processed_offset, true) AS is_pending
    FROM readers LEFT JOIN stored USING (client_id, topic, partition_id) JOIN messages USING (topic, partition_id))
GROUP BY ALL
