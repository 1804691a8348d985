-- Each distinct non-blank entry of the wallet list.
SELECT wallet_id, count(*) AS times_listed,
       starts_with(wallet_id, '0x') AND length(wallet_id) = 42 AS is_valid,
       if(is_valid, lower(wallet_id), NULL) AS wallet
FROM wallet_list
WHERE NOT regexp_full_match(wallet_id, '[[:space:]]*')
GROUP BY wallet_id
