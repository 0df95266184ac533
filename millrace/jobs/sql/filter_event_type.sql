SELECT topic, partition_id, msg_offset, n_events, key_hex, payload_sha256, ts
FROM envelopes WHERE route = 'purchase-event'
