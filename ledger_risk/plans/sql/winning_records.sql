SELECT *, count(*) OVER (PARTITION BY wallet, tx_hash) AS copies
FROM {described_records}
QUALIFY row_number() OVER (PARTITION BY wallet, tx_hash ORDER BY is_call DESC, recency DESC) = 1
