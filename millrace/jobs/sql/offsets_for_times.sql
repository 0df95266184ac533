WITH targets AS (SELECT *, TIMESTAMPTZ '2025-02-28 00:00:00+00' + to_hours(unnest(range(48))) AS target_ts FROM ranges),
starts AS (
    SELECT topic, partition_id, target_ts, min(if(ts >= target_ts, msg_offset, log_end)) AS start_offset,
        arg_min(ts, msg_offset) FILTER (ts >= target_ts) AS found_ts
    FROM targets JOIN messages USING (topic, partition_id) GROUP BY ALL)
SELECT starts.*, count(*) FILTER (msg_offset >= start_offset) AS n_to_replay
FROM starts JOIN messages USING (topic, partition_id) GROUP BY ALL
