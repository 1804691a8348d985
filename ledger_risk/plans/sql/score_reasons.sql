WITH effects AS (
    SELECT wallet, feature, weight * (scaled - avg(scaled) OVER (PARTITION BY feature)) AS effect,
           (SELECT max(raw_score) - min(raw_score) FROM {raw_scores}) AS spread
    FROM {feature_values}
)
SELECT wallet, row_number() OVER (PARTITION BY wallet ORDER BY effect, feature)::INT AS reason_rank,
       feature, effect * 1000 / spread AS points
FROM effects
WHERE effect < -1e-9 AND spread >= 2.2e-15
QUALIFY reason_rank <= 3
