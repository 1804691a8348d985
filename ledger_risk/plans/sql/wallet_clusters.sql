WITH RECURSIVE links AS MATERIALIZED {partners},
clusters(wallet, cluster_id) USING KEY (wallet) AS (
    SELECT DISTINCT wallet, wallet FROM links
    UNION ALL
    SELECT partner, min(changed.cluster_id)
    FROM clusters changed
    JOIN links USING (wallet)
    JOIN recurring.clusters known ON known.wallet = partner
    WHERE changed.cluster_id < known.cluster_id
    GROUP BY partner
)
SELECT wallet, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
