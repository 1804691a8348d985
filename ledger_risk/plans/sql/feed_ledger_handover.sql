SELECT user_wallet, tx_hash, epoch_seconds, block_number, action, asset_symbol, amount,
       count(*) AS copies
FROM {feeds_to_ledger}
GROUP BY ALL
