WITH borrowers AS MATERIALIZED (
    SELECT hit, round(COLUMNS(* EXCLUDE (wallet, hit))::DOUBLE, 6) FROM {past_borrowers}
), ranked AS (
    SELECT signal, hit, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           sum(hit::INT) OVER rising / sum(hit::INT) OVER everyone
               - sum(1 - hit::INT) OVER rising / sum(1 - hit::INT) OVER everyone AS difference
    FROM borrowers UNPIVOT (value FOR signal IN (COLUMNS(* EXCLUDE (hit))))
    WINDOW everyone AS (PARTITION BY signal), rising AS (PARTITION BY signal ORDER BY value)
)
SELECT signal, count(*) FILTER (hit) AS liquidated, count(*) FILTER (NOT hit) AS "others",
       (avg(mid_rank) FILTER (hit) - (liquidated + 1) / 2) / nullif("others", 0) AS auc,
       if(liquidated * "others" > 0, max(abs(difference)), NULL) AS ks
FROM (SELECT feature AS signal FROM {default_weights} UNION ALL SELECT 'credit_score')
LEFT JOIN ranked USING (signal)
GROUP BY signal
