SELECT concat_ws(':', route, 'archiver', topic, partition_id) AS source_key, topic, partition_id, msg_offset FROM routed
