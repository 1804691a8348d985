SELECT wallet_id, times_listed, count(tx_hash) AS transactions,
       CASE WHEN NOT is_valid THEN 'skipped' WHEN transactions = 0 THEN 'no_transactions'
            ELSE 'scored' END AS outcome
FROM {wallet_entries} LEFT JOIN {winning_records} USING (wallet)
GROUP BY wallet_id, times_listed, is_valid
