SELECT route, topic, partition_id, 'archiver' AS client_id,
    concat_ws(':', route, client_id, topic, partition_id) AS source_key,
    msg_offset, key_hex, payload_sha256, ts, broker_host, broker_port
FROM routed QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY route, topic, partition_id)
