SELECT wallet, credit_score, band, score_range,
       rank() OVER (ORDER BY credit_score DESC) AS score_rank,
       cume_dist() OVER (ORDER BY credit_score) AS share_at_or_below
FROM {credit_scores} JOIN {bands} ON credit_score BETWEEN first_score AND last_score
