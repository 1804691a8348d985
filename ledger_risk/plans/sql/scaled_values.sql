-- Min-max scaling per population and feature. The including statement defines weighted_values.
SELECT *, if(high - low >= 2.2e-15, (value - low) / (high - low), 0) AS scaled
FROM (SELECT *, min(value) OVER peers AS low, max(value) OVER peers AS high
      FROM weighted_values
      WINDOW peers AS (PARTITION BY population, feature))
