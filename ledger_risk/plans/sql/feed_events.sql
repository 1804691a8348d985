-- The events of the feed ledger, as one population.
SELECT 1 AS population, user_wallet AS wallet, epoch_seconds AS seconds, lower(action) AS action,
       amount
FROM {feeds_to_ledger}
