WITH population_events AS {feed_events}
SELECT wallet, credit_score FROM {population_scores}
