SELECT folder_path, route, if(is_complete, 'keep', 'delete') AS decision, n_files, total_bytes
FROM folders WHERE route IN (FROM event_topics) QUALIFY folder_hour = max(folder_hour) OVER ()
