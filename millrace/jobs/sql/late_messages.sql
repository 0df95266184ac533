SELECT *, (floor(epoch(high_ts) / 3600) - floor(epoch(ts) / 3600))::BIGINT AS hours_late
FROM (
    SELECT topic, partition_id, msg_offset, ts, max(ts) OVER (
        PARTITION BY topic, partition_id
        ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
    FROM messages)
WHERE hours_late > 0
