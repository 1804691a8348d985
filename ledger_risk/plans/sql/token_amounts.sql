SELECT wallet, tx_hash, amount, asset_symbol, pool_id FROM {winning_records}
