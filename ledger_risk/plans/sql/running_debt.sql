SELECT record_id, wallet, asset, event_time, action, quantity, debt FROM {debt_events}
