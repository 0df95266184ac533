WITH resets AS (
    SELECT client_id, topic, partition_id, least(received_offset, processed_offset) AS wanted_offset, earliest_offset,
        log_end,
        CASE WHEN log_end IS NULL THEN 'no_log' WHEN wanted_offset < earliest_offset THEN 'below'
            WHEN wanted_offset > log_end THEN 'above' ELSE 'in_range' END AS status,
        if(status IN ('below', 'above'), log_end, wanted_offset) AS start_offset
    FROM stored LEFT JOIN ranges USING (topic, partition_id) WHERE received_offset IS NOT NULL)
SELECT resets.*, count(*) FILTER (msg_offset >= wanted_offset AND msg_offset < start_offset) AS n_skipped
FROM resets LEFT JOIN messages USING (topic, partition_id) GROUP BY ALL
