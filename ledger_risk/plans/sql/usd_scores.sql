WITH population_events AS (
    SELECT 1 AS population, priced.wallet, priced.action, seconds, amount_usd AS amount,
           price_source
    FROM {wallet_events} JOIN {priced_ledger} priced USING (record_id)
)
SELECT wallet, total_deposited, total_borrowed, total_repaid,
       count(*) FILTER (price_source = 'none') AS unpriced_rows, credit_score
FROM population_events
JOIN {population_features} USING (wallet)
JOIN {population_scores} USING (wallet)
GROUP BY ALL
