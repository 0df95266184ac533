SELECT topic, partition_id, min(msg_offset) AS msg_offset, max(msg_offset) AS last_offset, count(*) - 1 AS n_retries, ts
FROM messages m GROUP BY topic, partition_id, msg_key, ts, payload, if(payload IS NULL, m.msg_offset, NULL)
