WITH marked AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY topic, partition_id ORDER BY ts)) > 300000000 AS opens
    FROM messages WHERE ts IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY topic, partition_id ORDER BY ts) AS span FROM marked)
SELECT topic, partition_id, min(ts) AS span_start, max(ts) AS span_end, count(*) AS n_messages,
    min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM numbered GROUP BY topic, partition_id, span
