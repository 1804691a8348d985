SELECT wallet, sum(scaled * weight ORDER BY feature) AS raw_score
FROM {feature_values}
GROUP BY wallet
