SELECT tx_hash, sender, receiver, token_symbol, arg_max(epoch_seconds, recency) AS seconds
FROM {described_records}
WHERE NOT is_call AND sender <> receiver AND '' NOT IN (sender, receiver)
  AND sender NOT IN (SELECT market_address FROM lending_markets)
  AND receiver NOT IN (SELECT market_address FROM lending_markets)
GROUP BY ALL
