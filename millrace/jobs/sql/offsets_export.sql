SELECT client_id, topic, partition_id, kind,
    format('{}/{}/{}/{}partition-{}', base_path, client_id, topic, if(kind = 'processed', 'process/', ''), partition_id)
        AS node_path,
    to_json({'consumer': {'id': client_id}, 'offset': msg_offset, 'partition': partition_id,
        'broker': {'host': broker_host, 'port': e.broker_port}, 'topic': topic})::VARCHAR AS doc
FROM current_entries e JOIN subscriptions USING (client_id) WHERE base_path IS NOT NULL
