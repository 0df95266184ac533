WITH numbered AS (
    SELECT event_type AS topic, file_path, row_no, len(items) AS n_events,
        flatten([[e.event_type, e.msg] FOR e IN items]) AS texts,
        row_number() OVER (PARTITION BY event_type ORDER BY file_path, row_no) - 1 AS place
    FROM committed),
encoded AS (
    SELECT *, unhex(array_to_string([
        array_to_string([printf('%02X', (2 * p.n >> 7 * i) % 128 + if(2 * p.n >> 7 * i > 127, 128, 0))
            FOR i IN range(5) IF i = 0 OR 2 * p.n >> 7 * i > 0], '') || hex(p.text)
        FOR p IN [{'n': strlen(topic), 'text': topic}, {'n': n_events, 'text': ''}]
            || [{'n': strlen(t), 'text': t} FOR t IN texts]], '') || if(n_events = 0, '', '00')) AS payload
    FROM numbered)
SELECT topic, place % 2 AS partition_id, place // 2 AS msg_offset, file_path, row_no,
    octet_length(payload) AS payload_bytes, sha256(payload) AS payload_sha256
FROM encoded
