SELECT topic, window_start, count(*) AS n_messages, sum(size)::BIGINT AS payload_bytes,
    count(*) FILTER (status = 'null_payload') AS n_null, count(*) FILTER (status = 'corrupt') AS n_corrupt,
    n_corrupt / n_messages AS corrupt_share
FROM (
    SELECT topic, size, status, time_bucket(INTERVAL 1 MINUTE, ts) - to_minutes(unnest(range(5))) AS window_start
    FROM envelopes WHERE ts IS NOT NULL)
GROUP BY topic, window_start
