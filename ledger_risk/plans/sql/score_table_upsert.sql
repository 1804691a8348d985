WITH population_events AS {early_events}
SELECT wallet, second_run.credit_score, first_run.credit_score AS previous_score,
       CASE WHEN previous_score IS NULL THEN 'inserted'
            WHEN previous_score = second_run.credit_score THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM {credit_scores} second_run LEFT JOIN {population_scores} first_run USING (wallet)
