WITH weighted_values AS (
    SELECT profile AS population, wallet, feature, value, if(isfinite(weight), weight, 0) AS weight
    FROM (SELECT wallet, feature, value,
                 unnest((SELECT list(DISTINCT profile) FROM weight_profiles)) AS profile
          FROM {feature_values})
    LEFT JOIN weight_profiles USING (profile, feature)
)
SELECT population AS profile, wallet, other.credit_score,
       other.credit_score - usual.credit_score AS score_change
FROM {weighted_scores} other JOIN {credit_scores} usual USING (wallet)
