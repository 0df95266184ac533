SELECT file_path, row_no, unnest(range(len(items)))::INT AS event_no, route, folder_hour,
    unnest(items, recursive := true)
FROM committed
