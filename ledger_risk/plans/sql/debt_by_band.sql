WITH debts AS (SELECT wallet, asset, arg_max(debt, step) AS debt FROM {debt_events} GROUP BY ALL),
prices AS (SELECT asset, arg_max(quote, quoted_at) AS price FROM {usable_quotes} GROUP BY asset)
SELECT band, asset, count(*) AS debtors, sum(debt) AS open_debt,
       sum(debt)::DOUBLE * max(price) AS open_debt_usd
FROM debts JOIN {score_bands} USING (wallet) LEFT JOIN prices USING (asset)
WHERE debt > 0
GROUP BY band, asset
