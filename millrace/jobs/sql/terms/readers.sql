SELECT DISTINCT client_id, topic, partition_id, base_path, fetch_size_bytes, earliest_offset, log_end
FROM listed JOIN ranges USING (topic)
WHERE partition_count IS NULL OR (partition_id >= 0 AND partition_id < partition_count)
