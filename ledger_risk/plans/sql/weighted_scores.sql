-- The raw and the final score per population and wallet of weighted_values.
WITH sums AS (
    SELECT population, wallet, sum(scaled * weight ORDER BY feature) AS raw_score,
           min(raw_score) OVER (PARTITION BY population) AS worst,
           max(raw_score) OVER (PARTITION BY population) AS best
    FROM {scaled_values}
    GROUP BY population, wallet
)
SELECT population, wallet, raw_score,
       round_even(1000 * if(best - worst >= 2.2e-15, (raw_score - worst) / (best - worst), 0), 0)
           ::INT AS credit_score
FROM sums
