WITH lists AS (SELECT client_id, topic, partition_count, count(*)::INT AS times_listed FROM listed GROUP BY ALL),
sizes AS (SELECT topic, partition_id, count(*) AS n FROM messages GROUP BY ALL),
candidates AS (
    SELECT *, unnest(range(partition_count)) AS partition_id FROM lists
    UNION SELECT lists.*, partition_id FROM lists JOIN sizes USING (topic))
SELECT client_id, topic, partition_id,
    CASE WHEN n IS NULL THEN 'missing'
        WHEN partition_count IS NULL OR (partition_id >= 0 AND partition_id < partition_count) THEN 'assigned'
        ELSE 'unread' END AS status,
    times_listed, coalesce(n, 0) AS n_messages
FROM candidates LEFT JOIN sizes USING (topic, partition_id)
