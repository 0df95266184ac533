WITH unrouted AS (
    SELECT topic, partition_id, msg_offset, route AS old_route, name AS new_route, n_events,
        flatten([[e.event_type, e.msg] FOR e IN items]) AS texts
    FROM subscribed LEFT JOIN event_topics
    ON name = translate(trim(route, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    WHERE status = 'ok' AND NOT is_routed)
SELECT * EXCLUDE (texts), if(new_route IS NULL, NULL, sha256(unhex(array_to_string([
        array_to_string([printf('%02X', (2 * p.n >> 7 * i) % 128 + if(2 * p.n >> 7 * i > 127, 128, 0))
            FOR i IN range(5) IF i = 0 OR 2 * p.n >> 7 * i > 0], '') || hex(p.text)
        FOR p IN [{'n': strlen(new_route), 'text': new_route}, {'n': n_events, 'text': ''}]
            || [{'n': strlen(t), 'text': t} FOR t IN texts]], '') || if(n_events = 0, '', '00')))) AS new_payload_sha256
FROM unrouted
