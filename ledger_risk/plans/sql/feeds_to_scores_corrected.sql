WITH population_events AS (SELECT 1 AS population, * FROM {corrected_feed_events})
SELECT wallet, corrected.credit_score, usual.credit_score AS default_score,
       corrected.credit_score - usual.credit_score AS score_change
FROM {population_scores} corrected JOIN {feed_scores} usual USING (wallet)
