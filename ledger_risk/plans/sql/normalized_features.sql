SELECT *
FROM (SELECT wallet, feature, scaled FROM {feature_values})
PIVOT (first(scaled) FOR feature IN (
    'num_deposits', 'total_deposited', 'num_borrows', 'total_borrowed', 'num_repays',
    'total_repaid', 'repay_ratio', 'num_liquidations', 'borrow_to_deposit_ratio', 'num_actions',
    'avg_time_between_actions', 'distinct_days_active', 'action_entropy'))
JOIN {raw_scores} USING (wallet)
