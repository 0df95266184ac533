WITH positions AS (
    SELECT client_id, topic, partition_id, mark_ts, max(msg_offset) FILTER (committed_at < mark_ts) AS position
    FROM (
        SELECT *, TIMESTAMPTZ '2025-02-28 01:00:00+00' + to_hours(unnest(range(48))) AS mark_ts
        FROM entries WHERE kind = 'processed')
    GROUP BY ALL)
SELECT client_id, p.topic, mark_ts, count(msg_offset) AS n_pending, coalesce(sum(size), 0)::BIGINT AS pending_bytes,
    count(DISTINCT m.partition_id) AS n_lagging
FROM positions p LEFT JOIN messages m
ON m.topic = p.topic AND m.partition_id = p.partition_id AND ts < mark_ts
    AND msg_offset > coalesce(position, -(1::HUGEINT << 64))
GROUP BY ALL
