WITH population_events AS (SELECT 1 AS population, * FROM {wallet_events})
SELECT wallet, credit_score FROM {population_scores}
