-- Scores under the default weights. The including statement defines population_events.
WITH weighted_values AS (SELECT * FROM {population_values} JOIN {default_weights} USING (feature))
SELECT * FROM {weighted_scores}
