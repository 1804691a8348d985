WITH weighted_values AS (
    SELECT population, wallet, feature, value, if(feature = population, 0, weight) AS weight
    FROM (SELECT *, unnest((SELECT list(feature) FROM {default_weights})) AS population
          FROM {feature_values})
)
SELECT population AS feature,
       avg(abs(other.credit_score - usual.credit_score)) AS mean_shift,
       max(abs(other.credit_score - usual.credit_score)) AS max_shift,
       count(*) FILTER (other.credit_score NOT BETWEEN first_score AND last_score) AS band_changes
FROM {weighted_scores} other JOIN {score_bands} usual USING (wallet) JOIN {bands} USING (band)
GROUP BY population
