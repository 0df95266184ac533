SELECT topic, partition_id, msg_offset, if(status = 'ok', 'unrouted', status) AS reason, route, key_hex,
    hex(payload) AS payload_hex, ts
FROM subscribed WHERE NOT is_routed
