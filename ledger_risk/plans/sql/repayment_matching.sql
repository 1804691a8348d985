WITH steps AS MATERIALIZED (
    SELECT *, lag(settled, 1, 0) OVER (PARTITION BY wallet, asset ORDER BY step) AS settled_before
    FROM {debt_events}
), parts AS (
    SELECT loan.record_id, loan.wallet, loan.asset, loan.quantity AS principal, paid.action,
           least(loan.lent, paid.settled)
               - greatest(loan.lent - loan.quantity, paid.settled_before) AS part,
           if(paid.settled >= loan.lent, paid.seconds - loan.seconds, NULL) AS closed_after
    FROM steps loan
    LEFT JOIN steps paid
      ON paid.wallet = loan.wallet AND paid.asset = loan.asset
     AND paid.settled > loan.lent - loan.quantity AND paid.settled_before < loan.lent
    WHERE loan.action = 'borrow'
)
SELECT record_id, wallet, asset, principal,
       coalesce(sum(part) FILTER (action = 'repay'), 0) AS repaid,
       coalesce(sum(part) FILTER (action = 'liquidationcall'), 0) AS liquidated,
       min(closed_after) AS seconds_to_close
FROM parts
GROUP BY ALL
