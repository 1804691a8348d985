-- The highest finite, positive price of each asset and instant.
SELECT asset_symbol AS asset, make_timestamp(epoch_us(quoted_at)) AS quoted_at,
       max(price_usd) AS quote
FROM price_quotes
WHERE isfinite(price_usd) AND price_usd > 0
GROUP BY ALL
