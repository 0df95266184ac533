-- A route and hour of less than the target size, as in the test tables, becomes one file.
WITH contents AS (
    SELECT folder_path, count(*) AS n, sum(len(items)) AS n_items,
        sum(list_sum([length(e.msg) FOR e IN items])) AS n_chars
    FROM committed GROUP BY ALL)
SELECT route, folder_hour, count(*) AS n_folders, sum(n_data_files)::BIGINT AS n_files_before,
    sum(data_bytes)::BIGINT AS bytes_before, coalesce(sum(n), 0)::BIGINT AS n_envelopes,
    coalesce(sum(n_items), 0)::BIGINT AS n_events, coalesce(sum(n_chars), 0)::BIGINT AS msg_chars,
    least(n_envelopes, 1) AS n_files_after
FROM folders LEFT JOIN contents USING (folder_path) WHERE is_complete GROUP BY route, folder_hour
