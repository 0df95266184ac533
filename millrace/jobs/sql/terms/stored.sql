SELECT client_id, topic, partition_id, arg_max(msg_offset, entry_id) FILTER (kind = 'received') AS received_offset,
    max(msg_offset) FILTER (kind = 'processed') AS processed_offset
FROM offset_ledger GROUP BY ALL
