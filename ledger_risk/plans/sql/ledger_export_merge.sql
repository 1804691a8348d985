WITH stored AS (
    SELECT DISTINCT record_id, user_wallet, epoch_seconds, raw.action, amount
    FROM ledger_events raw JOIN {typed_events} USING (record_id)
), changes AS (
    SELECT * FROM {ledger_file_scan} JOIN ledger_exports USING (export_id)
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY landed_at DESC, export_id DESC, pos DESC) = 1
)
SELECT record_id, user_wallet, epoch_seconds, action, amount,
       if(record_id IN (SELECT record_id FROM stored), 'replaced', 'inserted') AS outcome, export_id
FROM changes
UNION ALL
SELECT *, 'kept', NULL FROM stored ANTI JOIN changes USING (record_id)
