SELECT feature, min(value) AS min_value, max(value) AS max_value,
       max(value) - min(value) < 2.2e-15 AS is_constant
FROM (SELECT feature, value FROM {feature_values}
      UNION ALL SELECT 'raw_score', raw_score FROM {raw_scores})
GROUP BY feature
