SELECT called AS function_name, count(*) AS calls, count(DISTINCT wallet) AS wallets,
       action AS default_action, corrected_action,
       CASE WHEN action = 'contract_interaction' THEN 'unmatched'
            WHEN action = corrected_action THEN 'agrees' ELSE 'differs' END AS finding
FROM {winning_records}
WHERE is_call
GROUP BY called, action, corrected_action
