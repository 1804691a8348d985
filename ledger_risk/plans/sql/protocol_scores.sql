WITH population_events AS (
    SELECT [network, protocol] AS population, * FROM {wallet_events}
    WHERE network IS NOT NULL AND protocol IS NOT NULL
)
SELECT network, protocol, wallet, credit_score, count(*) AS num_actions,
       count(*) OVER (PARTITION BY network, protocol) AS population
FROM {population_scores} JOIN population_events USING (population, wallet)
GROUP BY network, protocol, wallet, credit_score
