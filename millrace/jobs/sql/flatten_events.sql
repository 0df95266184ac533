SELECT topic, partition_id, msg_offset, unnest(range(n_events))::INT AS event_no, route,
    unnest(items, recursive := true), ts
FROM envelopes
