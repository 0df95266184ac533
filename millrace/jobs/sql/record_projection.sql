SELECT 'archiver' AS client_id, topic, partition_id, msg_offset, key_hex, payload_sha256, ts, broker_host, broker_port
FROM messages
