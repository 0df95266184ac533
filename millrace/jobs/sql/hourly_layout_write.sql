SELECT route || '/hourly/' || hour_label AS hour_path, route, count(*) AS n_envelopes,
    sum(n_events)::BIGINT AS n_events,
    count(DISTINCT (topic, partition_id)) AS n_partitions, min(ts) AS min_ts, max(ts) AS max_ts
FROM routed GROUP BY ALL
