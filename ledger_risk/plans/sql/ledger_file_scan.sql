WITH elements AS (
    SELECT export_id, generate_subscripts(records, 1) - 1 AS pos, unnest(records) AS item
    FROM {sound_files}
), with_amount AS (
    SELECT *, coalesce(item ->> '$.actionData.amount', '0') AS text FROM elements
)
SELECT export_id, pos::INT AS pos,
       item ->> '$._id."$oid"' AS record_id,
       item ->> 'userWallet' AS user_wallet,
       item ->> 'txHash' AS tx_hash,
       CASE WHEN json_type(item, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(item ->> 'timestamp' AS BIGINT) END AS epoch_seconds,
       CASE WHEN json_type(item, '$.blockNumber') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(item ->> 'blockNumber' AS BIGINT) END AS block_number,
       item ->> 'action' AS action,
       item ->> '$.actionData.assetSymbol' AS asset_symbol,
       CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS amount
FROM with_amount
