SELECT name AS route, count(msg_offset) > 0 AS has_folder, count(msg_offset) AS n_envelopes
FROM (SELECT name FROM event_topics UNION SELECT 'refund-event') LEFT JOIN subscribed s ON s.route = name GROUP BY name
