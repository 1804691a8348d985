SELECT band, score_range, count(wallet) AS wallet_count
FROM {bands} LEFT JOIN {credit_scores} ON credit_score BETWEEN first_score AND last_score
GROUP BY ALL
ORDER BY band
