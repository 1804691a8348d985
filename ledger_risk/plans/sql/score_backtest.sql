SELECT band, count(wallet) AS borrowers, count(*) FILTER (hit) AS liquidated,
       avg(hit::INT) AS liquidation_rate
FROM {bands} LEFT JOIN {past_borrowers} ON credit_score BETWEEN first_score AND last_score
GROUP BY band
