-- Each number or string of each payload, in order, until the envelope ends or a fault is met.
WITH RECURSIVE parts(topic, partition_id, msg_offset, step, part, text_hex, rest, expected, n_left) AS (
    SELECT topic, partition_id, msg_offset, 0, '', '', hex(payload), 'route', 0::HUGEINT
    FROM messages WHERE payload IS NOT NULL
    UNION ALL
    SELECT topic, partition_id, msg_offset, step + 1, expected,
        substr(rest, strlen(digits) + 1, width::BIGINT), substr(rest, strlen(digits) + width::BIGINT + 1),
        CASE expected
            WHEN 'route' THEN 'count' WHEN 'size' THEN 'type' WHEN 'type' THEN 'msg'
            WHEN 'count' THEN CASE WHEN number = 0 THEN 'end' WHEN number < 0 THEN 'size' ELSE 'type' END
            ELSE if(n_left > 1, 'type', 'count') END,
        CASE expected WHEN 'count' THEN abs(number) WHEN 'msg' THEN n_left - 1 ELSE n_left END
    FROM (
        SELECT *, if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS number,
            if(expected IN ('count', 'size'), 0, 2 * number) AS width
        FROM (
            SELECT *, list_sum([(('0x' || digits[2 * i + 1:2 * i + 2])::INT % 128)::HUGEINT << (7 * i)
                FOR i IN range(strlen(digits) // 2)]) AS zigzag
            FROM (SELECT *, regexp_extract(rest, '^([89A-F].){0,9}[0-7].') AS digits
            FROM parts WHERE expected <> 'end')))
    WHERE zigzag < 1::HUGEINT << 64 AND width BETWEEN 0 AND strlen(rest) - strlen(digits))
SELECT topic, partition_id, msg_offset, step, part, expected = 'end' AS closes,
    coalesce(try(decode(unhex(text_hex))), array_to_string([
        decode(unhex(if(regexp_full_match(letter, '[0-7].|[CD].{3}|E.{5}|F.{7}'), letter, 'EFBFBD')))
        FOR letter IN regexp_extract_all(text_hex,
            '(C[2-9A-F]|D.)([89AB].)?|E0([AB].([89AB].)?)?|ED([89].([89AB].)?)?|E.([89AB].){0,2}'
            || '|F0([9AB].([89AB].){0,2})?|F4(8.([89AB].){0,2})?|F[1-3]([89AB].){0,3}|..')], '')) AS text
FROM parts
