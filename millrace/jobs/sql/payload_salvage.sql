SELECT topic, partition_id, msg_offset,
    unnest(if(len(whole_events) = 0, [-1], range(len(whole_events))))::INT AS event_no,
    whole_route AS route, unnest(whole_events, recursive := true)
FROM envelopes WHERE status = 'corrupt'
