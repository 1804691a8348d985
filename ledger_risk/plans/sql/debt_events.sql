-- Borrows and payments in order, with the debt after each and the totals lent and settled so far.
WITH sized AS (
    SELECT *, if(amount < 1e19, try_cast(amount_text AS DECIMAL(38, 8)), NULL) AS quantity
    FROM {timed_records}
    WHERE action IN ('borrow', 'repay', 'liquidationcall') AND asset IS NOT NULL
), balances AS (
    SELECT *, row_number() OVER in_order AS step,
           sum(if(action = 'borrow', quantity, -quantity)) OVER in_order AS balance,
           sum(if(action = 'borrow', quantity, 0)) OVER in_order AS lent
    FROM sized
    WHERE quantity > 0 AND quantity < 1000000000000000000
    WINDOW in_order AS (PARTITION BY wallet, asset ORDER BY seconds, action <> 'borrow', record_id)
)
SELECT *, balance - least(0, min(balance) OVER (PARTITION BY wallet, asset ORDER BY step)) AS debt,
       lent - debt AS settled
FROM balances
