SELECT r.*, coalesce(is_complete, false) AS is_confirmed FROM batch_records r LEFT JOIN folders USING (folder_path)
