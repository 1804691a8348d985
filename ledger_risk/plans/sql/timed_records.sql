-- Each record with a wallet and a time, once.
SELECT DISTINCT * FROM {wallet_events} WHERE seconds IS NOT NULL
