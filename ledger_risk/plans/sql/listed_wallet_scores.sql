SELECT wallet, ledger.credit_score AS ledger_score, feeds.credit_score AS feed_score,
       feed_score - ledger_score AS score_gap
FROM (SELECT DISTINCT wallet FROM {wallet_entries} WHERE is_valid)
LEFT JOIN {credit_scores} ledger USING (wallet)
LEFT JOIN {feed_scores} feeds USING (wallet)
