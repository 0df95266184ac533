SELECT route, topic, partition_id, msg_offset FROM envelopes WHERE status = 'ok'
