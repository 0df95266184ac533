SELECT client_id, topic, partition_id, earliest_offset, received_offset, processed_offset,
    CASE WHEN received_offset IS NULL THEN 'earliest' WHEN processed_offset < received_offset THEN 'processed'
        ELSE 'received' END AS basis,
    CASE basis WHEN 'earliest' THEN earliest_offset WHEN 'processed' THEN processed_offset ELSE received_offset END
        AS start_offset,
    coalesce(processed_offset + 1, earliest_offset) AS next_offset
FROM readers LEFT JOIN stored USING (client_id, topic, partition_id)
