WITH records AS (SELECT *, count(*) AS copies FROM {typed_events} GROUP BY ALL)
SELECT record_id, 'no_wallet' AS problem, copies FROM records WHERE coalesce(wallet, '') = ''
UNION ALL SELECT record_id, 'no_action', copies FROM records WHERE coalesce(action, '') = ''
UNION ALL SELECT record_id, 'bad_time', copies FROM records WHERE seconds IS NULL
UNION ALL SELECT record_id, 'bad_amount', copies FROM records WHERE amount IS NULL
UNION ALL SELECT record_id, 'repeated', copies FROM records WHERE copies > 1
