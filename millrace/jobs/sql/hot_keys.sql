SELECT topic, key_hex, (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS n_keyed, count(*) AS approx_messages
FROM messages WHERE msg_key IS NOT NULL GROUP BY topic, key_hex QUALIFY approx_messages >= 0.015::DOUBLE * n_keyed
