SELECT wallet, row_number() OVER in_time - 1 AS gap_number, event_time,
       seconds - lag(seconds) OVER in_time AS gap_seconds
FROM {wallet_events}
WHERE seconds IS NOT NULL
WINDOW in_time AS (PARTITION BY wallet ORDER BY seconds)
QUALIFY gap_number > 0
