SELECT folder_path, f.route, f.folder_hour, f.is_complete, completed_at, n_data_files, data_bytes,
    count(row_no) AS n_envelopes, coalesce(sum(len(items)), 0)::BIGINT AS n_events
FROM folders f LEFT JOIN folder_rows USING (folder_path) GROUP BY ALL
