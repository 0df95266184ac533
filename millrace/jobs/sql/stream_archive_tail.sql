SELECT route, folder_hour, event_type, count(*) AS n_events, count(DISTINCT folder_path) AS n_folders
FROM (SELECT route, folder_hour, folder_path, unnest(items, recursive := true) FROM committed) GROUP BY ALL
