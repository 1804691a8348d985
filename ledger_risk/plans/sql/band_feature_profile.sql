SELECT band, feature, count(*) AS wallets, min(value) AS min_value, median(value) AS median_value,
       avg(value) AS mean_value, max(value) AS max_value
FROM {feature_values} JOIN {score_bands} USING (wallet)
GROUP BY band, feature
