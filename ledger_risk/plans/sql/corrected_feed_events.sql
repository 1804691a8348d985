SELECT wallet, epoch_seconds AS seconds,
       replace(lower(corrected_action), 'liquidate', 'liquidationcall') AS action, amount
FROM {winning_records} SEMI JOIN {wallet_entries} USING (wallet)
