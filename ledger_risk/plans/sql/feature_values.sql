-- One row per wallet of the ledger and feature: its value, scaled value and default weight.
WITH population_events AS (SELECT 1 AS population, * FROM {wallet_events}),
weighted_values AS (SELECT * FROM {population_values} JOIN {default_weights} USING (feature))
SELECT wallet, feature, value, scaled, weight FROM {scaled_values}
