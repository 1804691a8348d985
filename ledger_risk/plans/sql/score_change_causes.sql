WITH population_events AS {early_events},
current_raw AS MATERIALIZED {raw_scores},
ranges AS (
    SELECT feature, weight, min(value) AS low, max(value) - min(value) AS spread
    FROM {feature_values}
    GROUP BY feature, weight
), idle AS (
    SELECT wallet,
           sum(weight * if(spread >= 2.2e-15, least(greatest((value - low) / spread, 0), 1), 0)
               ORDER BY feature) - (SELECT min(raw_score) FROM current_raw) AS above_worst,
           (SELECT max(raw_score) - min(raw_score) FROM current_raw) AS width
    FROM {population_values} JOIN ranges USING (feature)
    GROUP BY wallet
)
SELECT wallet, previous_score, credit_score,
       round_even(1000 * if(width >= 2.2e-15, least(greatest(above_worst / width, 0), 1), 0), 0)
           ::INT - previous_score AS population_points,
       credit_score - previous_score - population_points AS own_points
FROM idle JOIN {score_table_upsert} USING (wallet)
