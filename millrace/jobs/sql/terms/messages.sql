SELECT DISTINCT *, hex(msg_key) AS key_hex, sha256(payload) AS payload_sha256,
    coalesce(octet_length(payload), 0) AS size,
    coalesce(strftime(make_timestamp(epoch_us(ts)), '%Y/%m/%d/%H'), 'unknown') AS hour_label
FROM message_log
