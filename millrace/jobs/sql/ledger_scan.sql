SELECT client_id, topic, partition_id, received_offset,
    arg_max(committed_at, entry_id) FILTER (kind = 'received') AS received_at, processed_offset,
    min(committed_at) FILTER (kind = 'processed' AND msg_offset = processed_offset) AS processed_at,
    received_offset - processed_offset AS in_flight, count(*) AS n_entries
FROM entries JOIN stored USING (client_id, topic, partition_id) WHERE kind IN ('received', 'processed') GROUP BY ALL
