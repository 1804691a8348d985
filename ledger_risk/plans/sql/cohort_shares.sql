SELECT cohort, count(*) AS wallets,
       avg((repay_ratio > 0.8 + 1e-9)::INT) AS share_good_repayers,
       avg((num_liquidations = 0)::INT) AS share_never_liquidated,
       avg((kinds <= 1)::INT) AS share_single_action
FROM {cohorts}
JOIN (SELECT wallet, count(DISTINCT action) AS kinds FROM {wallet_events} GROUP BY wallet)
    USING (wallet)
GROUP BY cohort
