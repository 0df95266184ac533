SELECT * FROM entries WHERE kind IN ('received', 'processed')
QUALIFY row_number() OVER (
    PARTITION BY client_id, kind, topic, partition_id
    ORDER BY if(kind = 'processed', msg_offset, 0) DESC, entry_id DESC) = 1
