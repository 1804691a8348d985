WITH dated AS (SELECT *, date_trunc('month', event_date)::DATE AS own_month FROM {wallet_events}),
population_events AS (
    SELECT *
    FROM dated JOIN (SELECT DISTINCT own_month AS population FROM dated) ON own_month <= population
)
SELECT population AS month_start, wallet, credit_score, count(*) AS num_actions
FROM {population_scores} JOIN population_events USING (population, wallet)
GROUP BY ALL
