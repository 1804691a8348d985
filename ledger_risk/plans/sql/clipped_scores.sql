WITH placed AS (
    SELECT *, 100 * row_number() OVER (PARTITION BY feature ORDER BY value)
                  >= 99 * count(*) OVER (PARTITION BY feature) AS is_top
    FROM {feature_values}
), weighted_values AS (
    SELECT 1 AS population, wallet, feature, weight,
           least(value, min(value) FILTER (is_top) OVER (PARTITION BY feature)) AS value
    FROM placed
)
SELECT wallet, clipped.credit_score, usual.credit_score AS default_score
FROM {weighted_scores} clipped JOIN {credit_scores} usual USING (wallet)
