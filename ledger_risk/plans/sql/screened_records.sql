-- Feed records with their verdict. The symbols are those of the listed deposit tokens.
SELECT *, kind = 'normal_transaction_contract_call' AS is_call,
       CASE WHEN NOT is_call AND coalesce(token_symbol, '') NOT IN (
                     'cAAVE', 'cBAT', 'cCOMP', 'cDAI', 'cETH', 'cLINK', 'cMKR', 'cSAI', 'cSUSHI',
                     'cUNI', 'cUSDC', 'cUSDT', 'cWBTC', 'cYFI', 'cZRX') THEN 'foreign_token'
            WHEN is_call AND coalesce(function_name, '') = '' THEN 'no_function'
            WHEN coalesce(tx_hash, '') = ''
              OR NOT regexp_full_match(time_text, '[0-9]{1,10}')
              OR NOT regexp_full_match(block_text, '[0-9]{1,18}')
              OR NOT regexp_full_match(value_text, '[0-9]{1,78}')
              OR NOT regexp_full_match(token_decimal, '[0-9]{0,2}') THEN 'malformed'
            WHEN try_cast(block_text AS BIGINT) > 99999999 THEN 'out_of_range'
            ELSE 'kept' END AS verdict
FROM {feed_records}
