WITH RECURSIVE placed AS MATERIALIZED (
    SELECT topic, partition_id, msg_offset, size, row_number() OVER by_offset AS place,
        sum(size) OVER by_offset AS total,
        unnest((SELECT list(DISTINCT fetch_size_bytes) FROM subscriptions WHERE fetch_size_bytes > 0)) AS budget
    FROM messages WINDOW by_offset AS (PARTITION BY topic, partition_id ORDER BY msg_offset)),
successors AS MATERIALIZED (
    SELECT budget, topic, partition_id, place, greatest(place + 1, beyond) AS successor
    FROM (SELECT * REPLACE (total - size + budget + 1 AS total) FROM placed) a
    ASOF JOIN (SELECT topic AS t, partition_id AS p, total, min(place) AS beyond FROM placed GROUP BY ALL) b
    ON topic = t AND partition_id = p AND a.total <= b.total),
starts AS (
    SELECT budget, topic, partition_id, place, 1::BIGINT AS slice_no FROM placed WHERE place = 1
    UNION ALL
    SELECT budget, topic, partition_id, successor, slice_no + 1
    FROM starts JOIN successors USING (budget, topic, partition_id, place))
SELECT budget AS fetch_size_bytes, topic, partition_id, slice_no, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(*) AS n_messages, sum(size)::BIGINT AS slice_bytes,
    sum(size) > budget AS is_oversize
FROM placed ASOF JOIN starts USING (budget, topic, partition_id, place) GROUP BY budget, topic, partition_id, slice_no
