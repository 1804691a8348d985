SELECT wallet, tx_hash, kind, response_id, pos, epoch_seconds, block_number, copies
FROM {winning_records}
