WITH spans AS (
    SELECT wallet, event_time, count(*) OVER (
        PARTITION BY wallet ORDER BY seconds RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS held
    FROM {timed_records}
)
SELECT wallet, count(*) AS events, max(held) AS peak_events,
       first(event_time ORDER BY held DESC, event_time) AS peak_start,
       max(held) / count(*) AS peak_share
FROM spans
GROUP BY wallet
