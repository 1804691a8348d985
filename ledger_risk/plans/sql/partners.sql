-- Each pair of wallets that share an edge, in both directions.
SELECT DISTINCT unnest([sender, receiver]) AS wallet, unnest([receiver, sender]) AS partner
FROM {transfer_edges}
