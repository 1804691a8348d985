WITH population_events AS {early_events},
early_scores AS MATERIALIZED {population_scores},
ranges AS (
    SELECT feature, min(value) AS low, max(value) - min(value) AS spread
    FROM {population_values}
    GROUP BY feature
), sums AS (
    SELECT wallet,
           sum(weight * if(spread >= 2.2e-15, least(greatest((value - low) / spread, 0), 1), 0)
               ORDER BY feature) - (SELECT min(raw_score) FROM early_scores) AS above_worst,
           (SELECT max(raw_score) - min(raw_score) FROM early_scores) AS width
    FROM {feature_values} LEFT JOIN ranges USING (feature)
    GROUP BY wallet
)
SELECT wallet,
       round_even(1000 * if(width >= 2.2e-15, least(greatest(above_worst / width, 0), 1), 0), 0)
           ::INT AS credit_score,
       wallet NOT IN (SELECT wallet FROM early_scores) AS is_new
FROM sums
