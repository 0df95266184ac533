WITH docs AS (
    SELECT * FROM doc_versions SEMI JOIN subscriptions USING (client_id, base_path)
    WHERE is_current AND msg_offset IS NOT NULL),
outcomes AS (
    SELECT client_id, topic, partition_id, kind, e.msg_offset AS ledger_offset, docs.msg_offset AS doc_offset,
        CASE WHEN ledger_offset IS NULL THEN 'inserted'
            WHEN kind = 'processed' AND doc_offset > ledger_offset THEN 'updated'
            WHEN kind = 'received' AND written_at > committed_at THEN 'updated' ELSE 'kept' END AS outcome
    FROM docs FULL JOIN current_entries e USING (client_id, topic, partition_id, kind))
SELECT * EXCLUDE (outcome), if(outcome = 'kept', ledger_offset, doc_offset) AS merged_offset, outcome FROM outcomes
