-- Ledger rows with their time and numbers typed; rows without a wallet are still there.
WITH numbers AS (
    SELECT text, try_cast(trim(text, ' ') AS DOUBLE) AS value
    FROM (SELECT action_data.amount FROM ledger_events
          UNION SELECT action_data.asset_price_usd FROM ledger_events) texts(text)
    WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
      AND isfinite(value)
)
SELECT record_id, user_wallet AS wallet, network, protocol, block_number,
       CASE WHEN epoch_seconds BETWEEN 0 AND 9999999999 THEN epoch_seconds END AS seconds,
       make_timestamp(seconds * 1000000) AS event_time,
       event_time::DATE AS event_date,
       lower(action) AS action,
       action_data.asset_symbol AS asset,
       action_data.amount AS amount_text,
       CASE WHEN action_data.amount IS NULL THEN 0 ELSE amounts.value END AS amount,
       prices.value AS stated_price,
       make_timestamp(epoch_us(ingested_at)) AS ingested_at
FROM ledger_events
LEFT JOIN numbers amounts ON amounts.text = action_data.amount
LEFT JOIN numbers prices ON prices.text = action_data.asset_price_usd
