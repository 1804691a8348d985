SELECT wallet, action, count(*) AS events, coalesce(sum(amount), 0) AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY wallet) AS share,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM {wallet_events}
WHERE action IS NOT NULL
GROUP BY wallet, action
