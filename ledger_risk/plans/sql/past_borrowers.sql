-- Borrowers as they stood at the cutoff, and whether they were liquidated from then on.
WITH population_events AS (
    SELECT 1 AS population, * FROM {wallet_events} WHERE event_date < '2024-10-01'
)
SELECT features.* EXCLUDE (population), credit_score,
       wallet IN (SELECT wallet FROM {wallet_events}
                  WHERE event_date >= '2024-10-01' AND action = 'liquidationcall') AS hit
FROM {population_features} features JOIN {population_scores} USING (wallet)
WHERE num_borrows > 0
