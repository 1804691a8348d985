SELECT wallet, tx_hash, kind, action FROM {winning_records}
