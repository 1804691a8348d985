SELECT md5(concat_ws(':', length(wallet), wallet, tx_hash)) AS record_id, wallet AS user_wallet,
       'ethereum' AS network, 'compound' AS protocol, tx_hash, tx_hash || '_' || action AS log_id,
       epoch_seconds, block_number, action, action AS action_type, amount, asset_symbol,
       NULL::VARCHAR AS asset_price_usd, pool_id, wallet AS user_id
FROM wallet_list JOIN {wallet_entries} USING (wallet_id) JOIN {winning_records} USING (wallet)
