SELECT feature, first(wallet ORDER BY value DESC, wallet) AS wallet, max(value) AS max_value,
       list(value ORDER BY value DESC)[2] AS runner_up_value,
       avg((scaled < 0.01)::INT) AS squeezed_share
FROM {feature_values}
GROUP BY feature
