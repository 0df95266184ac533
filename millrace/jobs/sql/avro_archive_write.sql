SELECT route, n_events, unnest(if(n_events = 0, [NULL], range(n_events)))::INT AS event_no,
    unnest(items, recursive := true)
FROM routed
