SELECT msg_offset, row_number() OVER (ORDER BY msg_offset) AS read_no, key_hex, payload_sha256, ts
FROM messages LEFT JOIN archiver_offsets USING (topic, partition_id)
WHERE topic = 'view-event' AND partition_id = 0 AND coalesce(msg_offset >= received_offset, true)
