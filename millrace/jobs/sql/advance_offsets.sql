WITH offers AS (
    SELECT client_id, topic, partition_id, folder_path, min(batch_time) AS batch_time,
        max(msg_offset) AS candidate_offset
    FROM records WHERE is_confirmed GROUP BY ALL)
SELECT *, max(candidate_offset) FILTER (candidate_offset > 0) OVER (
        PARTITION BY client_id, topic, partition_id ORDER BY batch_time, folder_path
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored_before,
    candidate_offset > coalesce(stored_before, 0) AS accepted,
    if(accepted, candidate_offset, stored_before) AS stored_after
FROM offers
