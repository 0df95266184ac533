SELECT client_id, time_bucket(INTERVAL 20 SECONDS, fetched_at) AS batch_start, count(DISTINCT fetch_id) AS n_fetches,
    count(DISTINCT (topic, partition_id)) AS n_partitions, count(*) AS n_records
FROM deliveries GROUP BY ALL
