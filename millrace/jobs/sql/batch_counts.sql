SELECT route, time_bucket(INTERVAL 20 SECONDS, ts) AS batch_start, count(*) AS n_envelopes,
    sum(n_events)::BIGINT AS n_events, count(DISTINCT (topic, partition_id)) AS n_partitions
FROM routed WHERE ts IS NOT NULL GROUP BY ALL
