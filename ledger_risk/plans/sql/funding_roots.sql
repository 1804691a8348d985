WITH RECURSIVE funders AS MATERIALIZED (
    SELECT receiver AS wallet, first(sender ORDER BY first_seconds, sender) AS funder,
           min(first_seconds) AS funded_at
    FROM {transfer_edges}
    GROUP BY receiver
), walks(wallet, funder, reached, depth, left_at) AS (
    SELECT wallet, funder, funder, 1, funded_at FROM funders
    UNION ALL
    SELECT walks.wallet, walks.funder, onward.funder, depth + 1, onward.funded_at
    FROM walks JOIN funders onward ON onward.wallet = reached AND onward.funded_at < left_at
)
SELECT wallet, funder, coalesce(arg_max(reached, depth), wallet) AS root_wallet,
       coalesce(max(depth), 0) AS depth
FROM (SELECT DISTINCT wallet FROM {partners}) LEFT JOIN walks USING (wallet)
GROUP BY wallet, funder
