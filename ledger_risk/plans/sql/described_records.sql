-- The kept feed records with their meaning; a greater recency is a later fetch.
SELECT *, row_number() OVER (ORDER BY fetched_at, response_id, pos) AS recency,
       coalesce(try_cast(time_text AS BIGINT), 0) AS epoch_seconds,
       coalesce(try_cast(block_text AS BIGINT), 0) AS block_number,
       lower(coalesce(function_name, '')) AS called,
       lower(coalesce(tx_from, '')) AS sender,
       lower(coalesce(tx_to, '')) AS receiver,
       CASE WHEN NOT is_call AND receiver = wallet
                THEN if(regexp_matches(called, 'mint|supply'), 'deposit', 'cToken_transfer_in')
            WHEN NOT is_call AND sender = wallet
                THEN if(regexp_matches(called, 'redeem|withdraw'),
                        'withdraw', 'cToken_transfer_out')
            WHEN NOT is_call THEN 'other'
            WHEN called LIKE '%borrow%' THEN 'borrow'
            WHEN called LIKE '%repay%' THEN 'repay'
            WHEN called LIKE '%liquidate%' THEN 'liquidate'
            WHEN called LIKE '%mint%' THEN 'deposit'
            WHEN called LIKE '%redeem%' THEN 'withdraw'
            ELSE 'contract_interaction' END AS action,
       CASE WHEN is_call AND called LIKE '%liquidate%' THEN 'liquidate'
            WHEN is_call AND called LIKE '%repay%' THEN 'repay'
            ELSE action END AS corrected_action,
       coalesce(try_cast(value_text AS DOUBLE), 0)
           / pow(10, coalesce(nullif(try_cast(token_decimal AS INT), 0), if(is_call, 18, 0)))
           AS amount,
       coalesce(nullif(token_symbol, ''), 'ETH') AS asset_symbol,
       coalesce(contract_address, tx_to, '') AS pool_id
FROM {screened_records}
WHERE verdict = 'kept'
