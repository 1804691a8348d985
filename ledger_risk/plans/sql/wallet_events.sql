SELECT * FROM {typed_events} WHERE wallet IS NOT NULL
