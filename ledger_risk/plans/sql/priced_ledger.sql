SELECT record_id, wallet, event_time, action, records.asset,
       if(stated_price > 0, stated_price, quote) AS price_usd,
       CASE WHEN stated_price > 0 THEN 'event' WHEN quote > 0 THEN 'quote' ELSE 'none' END
           AS price_source,
       amount * price_usd AS amount_usd
FROM (SELECT DISTINCT * FROM {wallet_events}) records
ASOF LEFT JOIN {usable_quotes} quotes ON records.asset = quotes.asset AND event_time >= quoted_at
