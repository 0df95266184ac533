SELECT topic, partition_id, msg_offset, status, route, n_events,
    if(n_events = 0, '', array_to_string([e.event_type FOR e IN items], ',')) AS event_types,
    if(n_events = 0, 0, list_sum([length(e.msg) FOR e IN items]))::BIGINT AS msg_chars
FROM envelopes
