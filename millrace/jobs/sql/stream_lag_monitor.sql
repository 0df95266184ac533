SELECT client_id, topic, count(*) AS n_partitions, count(*) FILTER (lag = 0) AS n_caught_up,
    sum(lag)::BIGINT AS total_lag,
    max(lag) AS max_lag, first(partition_id ORDER BY lag DESC, partition_id) AS worst_partition
FROM (
    SELECT *, if(processed_offset IS NULL, log_end - earliest_offset,
        greatest(log_end - 1 - processed_offset, 0)) AS lag
    FROM stored JOIN ranges USING (topic, partition_id))
GROUP BY ALL
