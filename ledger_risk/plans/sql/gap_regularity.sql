SELECT wallet, count(*) AS gaps, median(gap_seconds) AS median_gap, max(gap_seconds) AS max_gap,
       first(gap_seconds ORDER BY copies DESC, gap_seconds) AS usual_gap,
       max(copies) / count(*) AS usual_share,
       stddev_pop(gap_seconds) / nullif(avg(gap_seconds), 0) AS variation
FROM (SELECT *, count(*) OVER (PARTITION BY wallet, gap_seconds) AS copies FROM {action_gaps})
GROUP BY wallet
