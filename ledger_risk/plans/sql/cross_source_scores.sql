WITH pooled AS (
    SELECT lower(wallet) AS wallet, seconds, action, amount, false AS from_feed
    FROM (SELECT DISTINCT * FROM {wallet_events})
    UNION ALL SELECT *, true FROM {corrected_feed_events}
), population_events AS (
    SELECT 1 AS population,
           * REPLACE (CASE action WHEN 'liquidate' THEN 'liquidationcall'
                                  WHEN 'withdraw' THEN 'redeemunderlying' ELSE action END AS action)
    FROM pooled
)
SELECT wallet, count(*) FILTER (NOT from_feed) AS ledger_rows,
       count(*) FILTER (from_feed) AS feed_rows, credit_score
FROM pooled JOIN {population_scores} USING (wallet)
GROUP BY ALL
