SELECT write_id, CASE WHEN kind IS NULL THEN 'foreign' WHEN msg_offset IS NULL THEN 'invalid' ELSE 'ok' END AS status,
    base_path, client_id, kind, topic, partition_id, if(status = 'ok', msg_offset, NULL) AS msg_offset,
    if(status = 'ok', broker_host, NULL) AS broker_host, if(status = 'ok', broker_port, NULL) AS broker_port,
    if(status = 'ok', agrees, NULL) AS agrees, is_current
FROM doc_versions
