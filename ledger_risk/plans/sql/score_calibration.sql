-- The isotonic fit by its min-max formula over the mean rates of all stretches of scores.
WITH counts AS MATERIALIZED (
    SELECT credit_score, count(*) AS borrowers, count(*) FILTER (hit) AS liquidated,
           sum(borrowers) OVER (ORDER BY credit_score) AS borrowers_so_far,
           sum(liquidated) OVER (ORDER BY credit_score) AS liquidated_so_far
    FROM {past_borrowers}
    GROUP BY credit_score
), stretches AS (
    SELECT b.credit_score, b.borrowers, b.liquidated,
           max((b.liquidated_so_far - a.liquidated_so_far + a.liquidated)
               / (b.borrowers_so_far - a.borrowers_so_far + a.borrowers))
               OVER (PARTITION BY a.credit_score ORDER BY b.credit_score DESC) AS highest
    FROM counts a JOIN counts b ON a.credit_score <= b.credit_score
)
SELECT credit_score, borrowers, liquidated, min(highest) AS probability FROM stretches GROUP BY ALL
