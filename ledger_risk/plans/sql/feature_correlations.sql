WITH signals AS MATERIALIZED (
    SELECT wallet, feature AS signal, scaled FROM {feature_values}
    UNION ALL SELECT wallet, 'credit_score', credit_score FROM {credit_scores}
), names AS (
    SELECT feature AS signal FROM {default_weights} UNION ALL SELECT 'credit_score'
), found AS (
    SELECT a.signal AS signal_a, b.signal AS signal_b, corr(a.scaled, b.scaled) AS correlation
    FROM signals a JOIN signals b USING (wallet)
    GROUP BY ALL
    HAVING isfinite(correlation)
)
SELECT *
FROM (SELECT a.signal AS signal_a, b.signal AS signal_b
      FROM names a JOIN names b ON a.signal < b.signal)
LEFT JOIN found USING (signal_a, signal_b)
