WITH movements AS (
    SELECT * FROM {described_records}
    WHERE NOT is_call
    QUALIFY recency = max(recency) OVER (
        PARTITION BY wallet, tx_hash, token_symbol, sender, receiver)
)
SELECT wallet, token_symbol, count(*) AS movements,
       sum(if(action = 'deposit', amount, 0)) AS deposited,
       sum(if(action = 'withdraw', amount, 0)) AS withdrawn,
       sum(if(action = 'cToken_transfer_in', amount, 0)) AS received,
       sum(if(action = 'cToken_transfer_out', amount, 0)) AS sent
FROM movements
WHERE action <> 'other'
GROUP BY wallet, token_symbol
