-- The hand-picked weight of each feature, in column order.
SELECT feature, weight::DOUBLE AS weight
FROM (VALUES
    ('num_deposits', 0.05),
    ('total_deposited', 0.10),
    ('num_borrows', -0.05),
    ('total_borrowed', -0.10),
    ('num_repays', 0.15),
    ('total_repaid', 0.15),
    ('repay_ratio', 0.20),
    ('num_liquidations', -0.25),
    ('borrow_to_deposit_ratio', -0.15),
    ('num_actions', -0.05),
    ('avg_time_between_actions', 0.05),
    ('distinct_days_active', 0.10),
    ('action_entropy', 0.10)
) weights(feature, weight)
