WITH slots AS (
    SELECT *, count(*) OVER (PARTITION BY wallet) AS held
    FROM (SELECT DISTINCT wallet, network, block_number, action, asset FROM {wallet_events})
    WHERE network IS NOT NULL AND block_number > 0 AND action IS NOT NULL AND asset IS NOT NULL
)
SELECT a.wallet AS wallet_a, b.wallet AS wallet_b, count(*) AS shared_slots,
       count(*) / (max(a.held + b.held) - count(*)) AS overlap
FROM slots a JOIN slots b USING (network, block_number, action, asset)
WHERE a.wallet < b.wallet
GROUP BY a.wallet, b.wallet
HAVING count(*) >= 3
