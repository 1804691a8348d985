-- The 13 features per population and wallet. The including statement defines population_events.
WITH gaps AS (
    SELECT *, seconds - lag(seconds) OVER (PARTITION BY population, wallet ORDER BY seconds) AS gap
    FROM population_events
), shares AS (
    SELECT population, wallet,
           count(*) / sum(count(*)) OVER (PARTITION BY population, wallet) AS share
    FROM population_events
    WHERE action IS NOT NULL
    GROUP BY population, wallet, action
), entropies AS (
    SELECT population, wallet, -sum(share * log2(share + 1e-9) ORDER BY share) AS entropy
    FROM shares
    GROUP BY ALL
)
SELECT population, wallet,
       count(*) FILTER (action = 'deposit') AS num_deposits,
       coalesce(sum(amount) FILTER (action = 'deposit'), 0) AS total_deposited,
       count(*) FILTER (action = 'borrow') AS num_borrows,
       coalesce(sum(amount) FILTER (action = 'borrow'), 0) AS total_borrowed,
       count(*) FILTER (action = 'repay') AS num_repays,
       coalesce(sum(amount) FILTER (action = 'repay'), 0) AS total_repaid,
       if(total_borrowed > 0, total_repaid / total_borrowed, 0) AS repay_ratio,
       count(*) FILTER (action = 'liquidationcall') AS num_liquidations,
       if(total_deposited > 0, total_borrowed / total_deposited, 0) AS borrow_to_deposit_ratio,
       count(*) AS num_actions,
       coalesce(avg(gap), 0) AS avg_time_between_actions,
       count(DISTINCT seconds // 86400) AS distinct_days_active,
       coalesce(max(entropy), 0) AS action_entropy
FROM gaps LEFT JOIN entropies USING (population, wallet)
GROUP BY population, wallet
