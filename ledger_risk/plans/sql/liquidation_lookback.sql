SELECT record_id, wallet, event_time,
       count(*) FILTER (action = 'borrow') OVER last_week AS borrows,
       count(*) FILTER (action = 'repay') OVER last_week AS repays,
       count(*) FILTER (action = 'deposit') OVER last_week AS deposits,
       count(*) FILTER (action = 'redeemunderlying') OVER last_week AS redeems,
       seconds - max(seconds) FILTER (action = 'borrow') OVER so_far AS seconds_since_borrow
FROM {timed_records}
WINDOW so_far AS (PARTITION BY wallet ORDER BY seconds),
       last_week AS (PARTITION BY wallet ORDER BY seconds RANGE 604800 PRECEDING)
QUALIFY action = 'liquidationcall'
