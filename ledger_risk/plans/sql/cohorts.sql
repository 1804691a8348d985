SELECT *, CASE WHEN credit_score <= 200 THEN 'low' WHEN credit_score >= 800 THEN 'high'
               ELSE 'middle' END AS cohort
FROM {credit_scores} JOIN {wallet_features} USING (wallet)
