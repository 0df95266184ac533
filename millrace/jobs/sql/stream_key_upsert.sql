SELECT topic, partition_id, key_hex, msg_offset, ts, payload_sha256 FROM messages WHERE msg_key IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY topic, partition_id, msg_key) AND payload IS NOT NULL
