SELECT * FROM entries WHERE committed_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
UNION ALL
SELECT * FROM entries WHERE committed_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
QUALIFY row_number() OVER (
    PARTITION BY client_id, kind, topic, partition_id
    ORDER BY if(kind = 'processed', msg_offset, 0) DESC, entry_id DESC) = 1
