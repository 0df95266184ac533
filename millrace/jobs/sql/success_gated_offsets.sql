WITH offsets AS (
    SELECT client_id, topic, partition_id, msg_offset, bool_or(is_confirmed) AS ok FROM records GROUP BY ALL),
runs AS (
    SELECT *, bool_and(ok) OVER (PARTITION BY client_id, topic, partition_id ORDER BY msg_offset) AS all_ok
    FROM offsets)
SELECT client_id, topic, partition_id, count(*) FILTER (ok) AS n_confirmed, count(*) FILTER (NOT ok) AS n_unconfirmed,
    max(msg_offset) FILTER (ok) AS confirmed_offset, min(msg_offset) FILTER (NOT ok) AS first_unconfirmed,
    max(msg_offset) FILTER (all_ok) AS safe_offset
FROM runs GROUP BY ALL
