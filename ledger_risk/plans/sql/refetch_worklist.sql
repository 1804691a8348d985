WITH attempts AS (
    SELECT *, outcome IN ('ok', 'empty') AS is_good, row_number() OVER (
        PARTITION BY wallet, feed ORDER BY fetched_at, response_id) AS attempt
    FROM {triaged_responses}
)
SELECT wallet, feed, coalesce(arg_max(outcome, attempt), 'never_fetched') AS reason,
       count(attempt) - coalesce(max(attempt) FILTER (is_good), 0) AS failures,
       max(fetched_at) FILTER (is_good) AS last_good_at
FROM (SELECT DISTINCT wallet, unnest(['tokentx', 'txlist']) AS feed
      FROM {wallet_entries} WHERE is_valid)
LEFT JOIN attempts USING (wallet, feed)
GROUP BY wallet, feed
HAVING reason NOT IN ('ok', 'empty')
