SELECT response_id, pos, wallet, kind, verdict FROM {screened_records}
