SELECT ['asset_month', 'asset', 'month', 'all'][grouping(asset, month_start) + 1] AS grain,
       asset, month_start, count(*) AS events, count(DISTINCT wallet) AS wallets,
       count(*) FILTER (action = 'liquidationcall') AS liquidations,
       coalesce(sum(amount_usd) FILTER (action = 'deposit'), 0) AS deposited_usd,
       coalesce(sum(amount_usd) FILTER (action = 'borrow'), 0) AS borrowed_usd,
       coalesce(sum(amount_usd) FILTER (action = 'repay'), 0) AS repaid_usd
FROM (SELECT *, date_trunc('month', event_time)::DATE AS month_start FROM {priced_ledger})
WHERE asset IS NOT NULL AND event_time IS NOT NULL
GROUP BY CUBE (asset, month_start)
HAVING count(*) > 0
