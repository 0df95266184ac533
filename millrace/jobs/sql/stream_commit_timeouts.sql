SELECT r.entry_id, r.client_id, r.topic, r.partition_id, r.msg_offset, r.committed_at AS received_at,
    min(p.committed_at) AS confirmed_at, count(p.entry_id) = 0 AS timed_out
FROM entries r LEFT JOIN (SELECT * FROM entries WHERE kind = 'processed') p
ON p.client_id = r.client_id AND p.topic = r.topic AND p.partition_id = r.partition_id AND p.msg_offset >= r.msg_offset
    AND p.committed_at BETWEEN r.committed_at AND r.committed_at + INTERVAL 10 MINUTES
WHERE r.kind = 'received' GROUP BY ALL
