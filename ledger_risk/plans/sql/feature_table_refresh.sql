SELECT *
FROM {wallet_features}
JOIN (SELECT wallet, max(ingested_at) AS last_ingested_at,
             count(DISTINCT [ingested_at < '2024-07-01', ingested_at < '2024-10-01'])::INT
                 AS deliveries
      FROM {wallet_events}
      GROUP BY wallet) USING (wallet)
