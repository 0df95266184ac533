WITH pairs AS (
    SELECT client_id, topic, partition_id, m.msg_offset, ts,
        min(epoch_us(committed_at) - epoch_us(ts)) FILTER (e.msg_offset >= m.msg_offset) / 1e6 AS seconds
    FROM messages m JOIN entries e USING (topic, partition_id) WHERE kind = 'processed' AND ts IS NOT NULL GROUP BY ALL)
SELECT client_id, topic, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS n_messages,
    count(seconds) AS n_covered, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM pairs GROUP BY ALL
