WITH numbered AS (
    SELECT *, count(*) FILTER (error_code = 0) OVER (
        PARTITION BY client_id, topic, partition_id ORDER BY fetch_id DESC) AS streak
    FROM (SELECT DISTINCT * FROM fetch_responses))
SELECT min(fetch_id) AS first_fetch_id, client_id, topic, partition_id, arg_min(fetched_at, fetch_id) AS started_at,
    count(*) FILTER (error_code <> 0) AS n_errors, count(*) FILTER (error_code = 1) AS n_out_of_range,
    n_errors >= 6 AS is_fatal, min(fetched_at) FILTER (error_code = 0) AS recovered_at,
    min(host) FILTER (error_code = 0) <> first(host ORDER BY fetch_id) AS failed_over
FROM (SELECT *, translate(broker_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
FROM numbered)
GROUP BY client_id, topic, partition_id, streak HAVING n_errors > 0
