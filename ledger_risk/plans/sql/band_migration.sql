WITH moves AS (
    SELECT month_start,
           lag(band, 1, 0) OVER (PARTITION BY wallet ORDER BY month_start) AS from_band,
           band AS to_band
    FROM {monthly_score_history} JOIN {bands} ON credit_score BETWEEN first_score AND last_score
)
SELECT month_start, from_band, to_band, count(*) AS wallets,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_band) AS share
FROM moves
GROUP BY month_start, from_band, to_band
