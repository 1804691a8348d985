WITH calls AS (
    SELECT wallet, receiver, epoch_seconds, is_error IS NOT DISTINCT FROM '1' AS failed
    FROM {winning_records}
    WHERE is_call AND called LIKE '%repay%' AND called NOT LIKE '%liquidate%'
)
SELECT wallet, count(*) AS repay_calls, count(*) FILTER (failed) AS failed_calls,
       count(*) FILTER (NOT EXISTS (
           SELECT 1 FROM calls later
           WHERE later.wallet = calls.wallet AND later.receiver = calls.receiver
             AND later.epoch_seconds >= calls.epoch_seconds AND NOT later.failed
       )) AS unresolved_calls
FROM calls
GROUP BY wallet
