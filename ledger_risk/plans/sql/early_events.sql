-- The events ingested before the cutoff, as one population.
SELECT 1 AS population, * FROM {wallet_events} WHERE ingested_at < '2024-10-01'
