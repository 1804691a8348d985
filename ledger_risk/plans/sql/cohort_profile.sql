SELECT cohort, count(*) AS wallets, avg(num_liquidations) AS mean_liquidations,
       avg(repay_ratio) AS mean_repay_ratio, avg(action_entropy) AS mean_entropy,
       avg(distinct_days_active) AS mean_days_active,
       avg(avg_time_between_actions) AS mean_gap_seconds
FROM {cohorts}
GROUP BY cohort
