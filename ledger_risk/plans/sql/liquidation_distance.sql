WITH RECURSIVE links AS MATERIALIZED {partners},
reached(wallet, hops, nearest_wallet) USING KEY (wallet) AS (
    SELECT DISTINCT lower(wallet), 0, lower(wallet) FROM {wallet_events}
    WHERE action = 'liquidationcall'
    UNION ALL
    SELECT partner, min(hops) + 1, min(nearest_wallet)
    FROM reached JOIN links USING (wallet)
    WHERE partner NOT IN (SELECT wallet FROM recurring.reached)
    GROUP BY partner
)
SELECT * FROM (SELECT DISTINCT wallet FROM links) LEFT JOIN reached USING (wallet)
