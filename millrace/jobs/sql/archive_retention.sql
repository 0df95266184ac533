SELECT route, folder_hour, count(*) FILTER (expires) AS n_expired, count(*) FILTER (NOT expires) AS n_kept,
    sum(if(expires, total_bytes, 0))::BIGINT AS bytes_freed, sum(if(expires, 0, total_bytes))::BIGINT AS bytes_kept
FROM (
    SELECT *, TIMESTAMPTZ '2025-02-28 00:00:00+00' AS cutoff,
        folder_hour < cutoff AND coalesce(last_modified < cutoff, true) AS expires
    FROM folders)
GROUP BY ALL
