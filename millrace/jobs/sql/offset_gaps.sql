SELECT topic, partition_id, lag(msg_offset) OVER by_offset + 1 AS gap_start, msg_offset - 1 AS gap_end,
    gap_end - gap_start + 1 AS n_missing, lag(ts) OVER by_offset AS ts_before, ts AS ts_after
FROM messages WINDOW by_offset AS (PARTITION BY topic, partition_id ORDER BY msg_offset) QUALIFY n_missing > 0
