SELECT user_wallet AS wallet, count(*) AS ledger_rows, count(DISTINCT tx_hash) AS transactions,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM {feeds_to_ledger}
GROUP BY user_wallet
