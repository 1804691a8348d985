SELECT response_id, pos::INT AS pos, wallet,
       if(feed = 'tokentx', 'erc20_token_transfer', 'normal_transaction_contract_call') AS kind,
       fetched_at,
       item ->> 'hash' AS tx_hash,
       item ->> 'timeStamp' AS time_text,
       item ->> 'blockNumber' AS block_text,
       item ->> 'from' AS tx_from,
       item ->> 'to' AS tx_to,
       item ->> 'contractAddress' AS contract_address,
       item ->> 'value' AS value_text,
       item ->> 'tokenSymbol' AS token_symbol,
       item ->> 'tokenDecimal' AS token_decimal,
       item ->> 'functionName' AS function_name,
       item ->> 'input' AS call_input,
       item ->> 'isError' AS is_error
FROM (SELECT * EXCLUDE (items), generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS item
      FROM {triaged_responses}
      WHERE feed IN ('tokentx', 'txlist'))
