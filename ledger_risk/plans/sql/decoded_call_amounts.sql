SELECT wallet, tx_hash, split_part(called, '(', 1) AS method, markets.asset_symbol,
       CASE WHEN NOT regexp_matches(coalesce(call_input, ''), '^0x[0-9a-fA-F]{72}')
                THEN 'unreadable'
            WHEN lower(call_input[11:74]) = repeat('f', 64) THEN 'everything'
            ELSE 'decoded' END AS outcome,
       if(outcome = 'decoded',
          list_sum([(instr('0123456789abcdef', lower(call_input[74 - place])) - 1) * pow(16, place)
                    FOR place IN range(64)]) / pow(10, asset_decimals), NULL) AS amount
FROM {winning_records} JOIN lending_markets markets ON lower(tx_to) = market_address
WHERE is_call AND method IN ('borrow', 'repayborrow', 'repay', 'mint', 'redeemunderlying')
