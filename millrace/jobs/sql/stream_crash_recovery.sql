SELECT route, hour_label, count(*) AS n_envelopes, sum(n_events)::BIGINT AS n_events,
    coalesce(sum(list_sum([length(e.msg) FOR e IN items])), 0)::BIGINT AS msg_chars
FROM routed GROUP BY ALL
