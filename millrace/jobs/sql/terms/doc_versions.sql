-- DuckDB accepts trailing commas, NaN and Infinity, so these are looked for outside strings.
WITH versions AS (SELECT DISTINCT * FROM offset_docs),
objects AS (
    SELECT write_id, if(json_valid(doc) AND regexp_matches(doc, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(doc, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf'), doc, '{}') AS object
    FROM versions),
members AS (
    SELECT write_id, key, arg_max(value, id) AS value FROM objects, json_each(object) GROUP BY ALL),
documents AS (SELECT write_id, json_group_object(key, value) AS j FROM members GROUP BY ALL),
paths AS (
    SELECT *, CASE
            WHEN regexp_full_match(node_path, '(?s).*/[^/]+/[^/]+/process/partition-(0|[1-9][0-9]{0,17})')
                THEN 'processed'
            WHEN regexp_full_match(node_path, '(?s).*/[^/]+/[^/]+/partition-(0|[1-9][0-9]{0,17})') THEN 'received'
        END AS kind,
        string_split(node_path, '/')[:CASE kind WHEN 'processed' THEN -3 WHEN 'received' THEN -2 END] AS names
    FROM versions)
SELECT write_id, node_path, written_at, kind, array_to_string(names[:-3], '/') AS base_path, names[-2] AS client_id,
    names[-1] AS topic, if(kind IS NULL, NULL, regexp_extract(node_path, '[0-9]+$'))::BIGINT AS partition_id,
    if(json_type(j, '$.offset') LIKE '%BIGINT', try_cast(j ->> '$.offset' AS BIGINT), NULL) AS msg_offset,
    if(json_type(j, '$.broker.host') = 'VARCHAR', j ->> '$.broker.host', NULL) AS broker_host,
    if(json_type(j, '$.broker.port') LIKE '%BIGINT', try_cast(j ->> '$.broker.port' AS INT), NULL) AS broker_port,
    coalesce((j -> '$.consumer.id') = to_json(client_id) AND (j -> '$.topic') = to_json(topic)
        AND (j -> '$.partition') = to_json(partition_id), false) AS agrees,
    write_id = max(write_id) OVER (PARTITION BY node_path) AS is_current
FROM paths LEFT JOIN documents USING (write_id)
