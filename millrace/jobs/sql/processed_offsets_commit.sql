WITH candidates AS (
    SELECT client_id, topic, partition_id, max(msg_offset) AS candidate_offset
    FROM records WHERE is_confirmed GROUP BY ALL)
SELECT client_id, topic, partition_id, processed_offset AS old_offset, candidate_offset,
    if(candidate_offset > coalesce(old_offset, 0), candidate_offset, old_offset) AS new_offset,
    new_offset IS DISTINCT FROM old_offset AS advanced
FROM candidates FULL JOIN stored USING (client_id, topic, partition_id)
WHERE coalesce(candidate_offset, processed_offset) IS NOT NULL
