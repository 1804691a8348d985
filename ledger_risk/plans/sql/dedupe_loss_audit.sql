SELECT wallet, tx_hash, lost.token_symbol, lost.action AS lost_action, kept.action AS kept_action,
       lost.amount AS lost_amount, kept.amount AS kept_amount
FROM {winning_records} kept JOIN {described_records} lost USING (wallet, tx_hash)
WHERE kept.is_call AND NOT lost.is_call
QUALIFY lost.recency = max(lost.recency) OVER (PARTITION BY wallet, tx_hash)
