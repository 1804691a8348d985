WITH history AS MATERIALIZED {monthly_score_history},
records AS MATERIALIZED {timed_records},
loans AS (
    SELECT wallet, seconds, liquidated, seconds_to_close,
           date_trunc('month', event_date)::DATE AS vintage
    FROM {repayment_matching} JOIN records USING (record_id, wallet)
), observed AS (
    SELECT *, coalesce(seconds_to_close <= 86400 * age_days, false) AS is_closed,
           (SELECT max(month_start) FROM history WHERE month_start < vintage) AS month_start
    FROM (SELECT *, unnest([7, 30, 90, 180]) AS age_days FROM loans)
    WHERE seconds + 86400 * age_days <= (SELECT max(seconds) FROM records)
)
SELECT vintage, coalesce(band, 0) AS band, age_days, count(*) AS loans,
       count(*) FILTER (is_closed AND liquidated = 0) AS repaid_loans,
       count(*) FILTER (is_closed AND liquidated > 0) AS liquidated_loans,
       count(*) FILTER (NOT is_closed) AS open_loans,
       avg((NOT is_closed)::INT) AS open_share
FROM observed
LEFT JOIN history USING (wallet, month_start)
LEFT JOIN {bands} ON credit_score BETWEEN first_score AND last_score
GROUP BY ALL
