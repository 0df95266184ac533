WITH documented AS (
    SELECT client_id, topic, partition_id, base_path, min(msg_offset) FILTER (kind = 'received') AS received_offset,
        min(msg_offset) AS lower_offset
    FROM doc_versions WHERE is_current GROUP BY ALL),
starts AS (
    SELECT client_id, topic, partition_id, if(received_offset IS NULL, earliest_offset, lower_offset) AS wanted,
        if(wanted BETWEEN earliest_offset AND log_end, wanted, log_end) AS start_offset
    FROM readers LEFT JOIN documented USING (client_id, topic, partition_id, base_path))
SELECT client_id, topic, partition_id, msg_offset, key_hex, payload_sha256, ts, broker_host, broker_port
FROM starts JOIN messages USING (topic, partition_id) WHERE msg_offset >= start_offset
