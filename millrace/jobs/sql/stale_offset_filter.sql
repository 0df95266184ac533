SELECT fetch_id, element_no, client_id, topic, partition_id, msg_offset,
    max(msg_offset) OVER (PARTITION BY fetch_id) AS max_received_offset
FROM deliveries
