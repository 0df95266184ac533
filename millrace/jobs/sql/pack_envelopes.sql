WITH numbered AS (
    SELECT event_type || '-event' AS topic, abs(user_id % 2) AS partition_id, event_type, coalesce(props, '') AS msg,
        row_number() OVER (PARTITION BY topic, partition_id ORDER BY event_id, msg) - 1 AS place
    FROM events WHERE event_type IS NOT NULL AND user_id IS NOT NULL),
packed AS (
    SELECT topic, partition_id, place // 4 AS msg_offset, count(*)::INT AS n_events,
        flatten(list([event_type, msg] ORDER BY place)) AS texts
    FROM numbered GROUP BY ALL)
SELECT topic, partition_id, msg_offset, n_events, array_to_string([
        array_to_string([printf('%02X', (2 * p.n >> 7 * i) % 128 + if(2 * p.n >> 7 * i > 127, 128, 0))
            FOR i IN range(5) IF i = 0 OR 2 * p.n >> 7 * i > 0], '') || hex(p.text)
        FOR p IN [{'n': strlen(topic), 'text': topic}, {'n': n_events, 'text': ''}]
            || [{'n': strlen(t), 'text': t} FOR t IN texts]], '') || '00' AS payload_hex
FROM packed
