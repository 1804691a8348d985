WITH history AS MATERIALIZED {monthly_score_history},
months AS (
    SELECT month_start, count(*) AS wallets, avg(credit_score) AS mean_score,
           month_start - INTERVAL 1 MONTH AS month_before
    FROM history
    GROUP BY month_start
), shares AS (
    SELECT month_start, band,
           (count(*) FILTER (credit_score BETWEEN first_score AND last_score) + 0.5::DOUBLE)
               / (count(*) + 5) AS share
    FROM (SELECT *, unnest(range(1, 11)) AS band FROM history) JOIN {bands} USING (band)
    GROUP BY month_start, band
)
SELECT month_start, wallets, mean_score,
       (SELECT sum((later.share - earlier.share) * ln(later.share / earlier.share))
        FROM shares later JOIN shares earlier USING (band)
        WHERE later.month_start = months.month_start AND earlier.month_start = month_before)
           AS stability_index
FROM months
