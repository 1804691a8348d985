SELECT response_id, wallet, feed, outcome, message, len(items)::INT AS records
FROM {triaged_responses}
