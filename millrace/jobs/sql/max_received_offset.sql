SELECT fetch_id, client_id, topic, partition_id, max(msg_offset) AS msg_offset, broker_host, broker_port
FROM deliveries GROUP BY ALL
