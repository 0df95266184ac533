SELECT folder_path, route, folder_hour, is_complete, file_path, row_no, event_type,
    [{'event_type': coalesce(e.event_type, ''), 'msg': coalesce(e.msg, '')} FOR e IN event_list] AS items
FROM archive_rows JOIN placed_files USING (file_path) JOIN folders USING (folder_path) WHERE is_data
