WITH transfers AS MATERIALIZED {peer_transfers}
SELECT sent.tx_hash, sent.sender, sent.receiver, sent.token_symbol,
       first(back.tx_hash ORDER BY back.seconds, back.tx_hash) AS return_hash,
       min(back.seconds - sent.seconds) AS seconds_to_return
FROM transfers sent
JOIN transfers back
  ON back.sender = sent.receiver AND back.receiver = sent.sender
 AND back.token_symbol = sent.token_symbol AND back.seconds - sent.seconds BETWEEN 1 AND 86400
GROUP BY ALL
