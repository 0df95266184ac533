SELECT * EXCLUDE (msg_offsets)
FROM (
    SELECT *, unnest(msg_offsets) AS msg_offset, unnest(range(len(msg_offsets)))::INT AS element_no
    FROM (SELECT DISTINCT * FROM fetch_responses WHERE error_code = 0))
WHERE msg_offset >= read_offset AND coalesce(msg_offset > list_max(msg_offsets[1:element_no]), true)
