SELECT record_id, wallet, network, protocol, block_number, event_time, event_date, action, asset,
       amount
FROM {wallet_events}
