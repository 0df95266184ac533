SELECT topic, partition_id, msg_offset, key_hex, payload_sha256, hour_label FROM messages
