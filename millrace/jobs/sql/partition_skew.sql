WITH loads AS (
    SELECT topic, partition_id, count(*) AS n_messages, sum(size)::BIGINT AS payload_bytes,
        count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio,
        count(*) - count(msg_key) AS n_unkeyed, count(DISTINCT msg_key) AS n_keys
    FROM messages GROUP BY topic, partition_id),
top_keys AS (
    SELECT topic, partition_id, key_hex, count(*) AS n FROM messages WHERE msg_key IS NOT NULL
    GROUP BY topic, partition_id, key_hex
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY n DESC, key_hex) = 1)
SELECT loads.*, key_hex AS top_key_hex, coalesce(n, 0) AS top_key_messages
FROM loads LEFT JOIN top_keys USING (topic, partition_id)
