WITH contents AS (
    SELECT route, items, count(*) FILTER (in_log) AS l, count(*) FILTER (NOT in_log) AS a
    FROM (SELECT route, items, true AS in_log FROM routed UNION ALL SELECT event_type, items, false FROM committed)
    GROUP BY ALL)
SELECT route, sum(l)::BIGINT AS n_log, sum(a)::BIGINT AS n_archive, sum(least(l, a))::BIGINT AS n_matched,
    n_log - n_matched AS n_log_only, sum(if(l = 0, a, 0))::BIGINT AS n_archive_only,
    n_archive - n_matched - n_archive_only AS n_surplus
FROM contents GROUP BY route
