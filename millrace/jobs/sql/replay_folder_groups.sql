WITH RECURSIVE held AS (
    SELECT *, count(*) OVER (PARTITION BY topic, partition_id, msg_offset) AS n_folders
    FROM (SELECT DISTINCT folder_path, topic, partition_id, msg_offset FROM batch_records)),
links AS MATERIALIZED (
    SELECT DISTINCT a.folder_path, b.folder_path AS other
    FROM held a JOIN held b USING (topic, partition_id, msg_offset)),
reachable AS (
    SELECT * FROM links
    UNION SELECT r.folder_path, links.other FROM reachable r JOIN links ON links.folder_path = r.other),
grouped AS (SELECT folder_path, min(other) AS group_path FROM reachable GROUP BY ALL)
SELECT folder_path, group_path, count(*) OVER (PARTITION BY group_path) AS group_size, count(*) AS n_messages,
    count(*) FILTER (n_folders > 1) AS n_shared
FROM grouped JOIN held USING (folder_path) GROUP BY folder_path, group_path
