WITH winners AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY client_id, topic, partition_id ORDER BY fetch_id DESC, msg_offset DESC) = 1)
SELECT client_id, topic, partition_id, o.msg_offset AS old_offset,
    coalesce(w.msg_offset, o.msg_offset) AS received_offset,
    if(fetch_id IS NULL, o.broker_host, w.broker_host) AS broker_host,
    if(fetch_id IS NULL, o.broker_port, w.broker_port) AS broker_port,
    CASE WHEN old_offset IS NULL THEN 'inserted' WHEN received_offset > old_offset THEN 'raised'
        WHEN received_offset < old_offset THEN 'lowered' ELSE 'same' END AS outcome
FROM winners w FULL JOIN (SELECT *
FROM current_entries WHERE kind = 'received') o USING (client_id, topic, partition_id)
