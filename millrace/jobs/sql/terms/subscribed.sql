SELECT *, coalesce(route IN (FROM event_topics), false) AS is_routed FROM envelopes WHERE topic IN (FROM event_topics)
