SELECT lower(wallet) AS address, count(DISTINCT wallet) AS spellings, count(*) AS events,
       min(credit_score) AS lowest_score, max(credit_score) AS highest_score
FROM {wallet_events} JOIN {credit_scores} USING (wallet)
GROUP BY address
HAVING spellings > 1
