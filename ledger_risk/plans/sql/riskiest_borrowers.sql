SELECT asset,
       row_number() OVER (PARTITION BY asset ORDER BY credit_score, count(*) DESC, wallet)::INT
           AS place,
       wallet, credit_score, count(*) AS borrows
FROM {wallet_events} JOIN {credit_scores} USING (wallet)
WHERE action = 'borrow' AND asset IS NOT NULL
GROUP BY asset, wallet, credit_score
QUALIFY place <= 20
