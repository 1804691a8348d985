WITH population_events AS (SELECT 1 AS population, * FROM {wallet_events})
SELECT * EXCLUDE (population) FROM {population_features}
