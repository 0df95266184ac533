WITH steps AS (
    SELECT entry_id, client_id, kind, topic, partition_id, msg_offset,
        lag(msg_offset) OVER (PARTITION BY client_id, kind, topic, partition_id ORDER BY entry_id) AS previous_offset
    FROM entries QUALIFY msg_offset < previous_offset),
exposed AS (
    SELECT s.*, count(*) FILTER (m.msg_offset > s.msg_offset AND m.msg_offset <= previous_offset) AS n_exposed
    FROM steps s LEFT JOIN messages m USING (topic, partition_id) GROUP BY ALL)
SELECT s.*, min(e.entry_id) AS recovered_entry_id, arg_min(e.committed_at, e.entry_id) AS recovered_at
FROM exposed s LEFT JOIN entries e
ON e.client_id = s.client_id AND e.kind = s.kind AND e.topic = s.topic AND e.partition_id = s.partition_id
    AND e.entry_id > s.entry_id AND e.msg_offset >= previous_offset
GROUP BY ALL
