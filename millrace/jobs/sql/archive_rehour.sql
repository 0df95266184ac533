WITH cut AS (SELECT folder_path, min(batch_time) AS batch_time FROM batch_records GROUP BY ALL),
contents AS (SELECT folder_path, count(*) AS n FROM committed GROUP BY ALL)
SELECT folder_path, folder_hour AS old_hour,
    coalesce(time_bucket(INTERVAL 1 HOUR, batch_time), folder_hour) AS new_hour,
    format('/archive/{}/hourly/{}/{}', route, strftime(make_timestamp(epoch_us(new_hour)), '%Y/%m/%d/%H'),
    name) AS new_path,
    ((epoch(new_hour) - epoch(old_hour)) / 3600)::BIGINT AS hours_moved, coalesce(n, 0) AS n_envelopes
FROM folders LEFT JOIN cut USING (folder_path) LEFT JOIN contents USING (folder_path) WHERE is_complete
