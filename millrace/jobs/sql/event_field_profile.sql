-- DuckDB accepts trailing commas, NaN and Infinity, so these are looked for outside strings.
WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS text_no, json_valid(msg) AND regexp_matches(msg, '^\s*\{')
        AND NOT regexp_matches(regexp_replace(msg, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf') AS is_object
    FROM (SELECT route, ts, unnest(items, recursive := true) FROM routed)),
observations AS (
    SELECT route, ts, key AS field_name, lower(arg_max(type, id)) AS type
    FROM texts, json_each(if(is_object, msg, '{}')) GROUP BY text_no, route, ts, key
    UNION ALL SELECT route, ts, '', 'not_object' FROM texts WHERE NOT is_object)
SELECT route, field_name,
    CASE WHEN type = 'varchar' THEN 'string' WHEN type IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE type END
        AS json_type,
    count(*) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts
FROM observations GROUP BY ALL
