WITH population_events AS {feed_events}
SELECT * EXCLUDE (population) FROM {population_features}
