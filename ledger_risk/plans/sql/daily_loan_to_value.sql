WITH RECURSIVE moves AS MATERIALIZED (
    SELECT wallet, asset, event_date, action,
           if(amount < 1e19, try_cast(amount_text AS DECIMAL(38, 8)), 1e18::DECIMAL(38, 8)) AS quantity,
           row_number() OVER (
               PARTITION BY wallet, asset ORDER BY seconds, action <> 'deposit', record_id
           ) AS step
    FROM {timed_records}
    WHERE asset IS NOT NULL AND amount > 0 AND quantity > 0
      AND (action = 'redeemunderlying' OR action = 'deposit' AND quantity < 1000000000000000000)
), deposits AS (
    SELECT DISTINCT wallet, asset, NULL::DATE AS event_date, 0 AS step, 0::DECIMAL(38, 8) AS held
    FROM moves
    UNION ALL
    SELECT wallet, asset, moves.event_date, moves.step,
           CASE WHEN action = 'deposit' THEN held + quantity
                WHEN quantity >= 1000000000000000000 THEN 0
                ELSE greatest(held - quantity, 0) END
    FROM deposits JOIN moves USING (wallet, asset)
    WHERE moves.step = deposits.step + 1
), balances AS (
    SELECT *, lead(event_date) OVER (PARTITION BY wallet, asset, is_debt ORDER BY step) AS until
    FROM (SELECT *, false AS is_debt FROM deposits
          UNION ALL SELECT wallet, asset, event_date, step, debt, true FROM {debt_events})
), closes AS (
    SELECT asset, quoted_at::DATE AS value_date, arg_max(quote, quoted_at) AS price
    FROM {usable_quotes}
    GROUP BY ALL
), positions AS (
    SELECT *
    FROM balances
    JOIN (SELECT DISTINCT value_date FROM closes)
      ON event_date <= value_date AND value_date < coalesce(until, 'infinity')
    WHERE held > 0
)
SELECT value_date, wallet,
       coalesce(sum(held::DOUBLE * price) FILTER (is_debt), 0) AS debt_usd,
       coalesce(sum(held::DOUBLE * price) FILTER (NOT is_debt), 0) AS collateral_usd,
       count(DISTINCT asset) FILTER (price IS NULL) AS unpriced_assets,
       debt_usd / nullif(collateral_usd, 0) AS loan_to_value
FROM positions ASOF LEFT JOIN closes USING (asset, value_date)
GROUP BY value_date, wallet
HAVING bool_or(is_debt)
