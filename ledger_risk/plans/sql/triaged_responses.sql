-- Each response with its outcome and, if it is good, the JSON objects of its result.
SELECT response_id, lower(address) AS wallet, feed,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       CASE WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'transport_error'
            WHEN (answer ->> 'status') = '1' THEN 'ok'
            WHEN (answer ->> 'message') = 'No transactions found' THEN 'empty'
            ELSE 'api_error' END AS outcome,
       answer ->> 'message' AS message,
       if(outcome = 'ok' AND list_has_all(['OBJECT'], json_type(answer, '$.result[*]')),
          json_extract(answer, '$.result[*]'), []) AS items
FROM (SELECT *, if(http_status < 400 AND json_valid(body), body, NULL) AS answer
      FROM explorer_responses)
