SELECT sender, receiver, count(*) AS transfers, count(DISTINCT token_symbol) AS tokens,
       min(seconds) AS first_seconds, max(seconds) AS last_seconds
FROM {peer_transfers}
GROUP BY sender, receiver
