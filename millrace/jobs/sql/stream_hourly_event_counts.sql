SELECT route, hour_label, event_type, count(*) AS n_events,
    count(DISTINCT (topic, partition_id, msg_offset)) AS n_envelopes
FROM (SELECT route, hour_label, topic, partition_id, msg_offset, unnest(items, recursive := true) FROM routed)
GROUP BY ALL
