-- "whole_route" and "whole_events" are what was read before any fault.
WITH read AS (
    SELECT topic, partition_id, msg_offset, bool_or(closes) AS decodes,
        min(text) FILTER (part = 'route') AS whole_route,
        coalesce(list(text ORDER BY step) FILTER (part IN ('type', 'msg')), []) AS texts
    FROM payload_parts GROUP BY ALL)
SELECT m.*, whole_route,
    [{'event_type': texts[2 * i + 1], 'msg': texts[2 * i + 2]} FOR i IN range(len(texts) // 2)] AS whole_events,
    CASE WHEN payload IS NULL THEN 'null_payload' WHEN decodes THEN 'ok' ELSE 'corrupt' END AS status,
    if(decodes, whole_route, NULL) AS route, if(decodes, whole_events, NULL) AS items, len(items)::INT AS n_events
FROM messages m LEFT JOIN read USING (topic, partition_id, msg_offset)
