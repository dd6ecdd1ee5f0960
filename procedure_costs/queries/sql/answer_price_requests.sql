SELECT * EXCLUDE (requested_at, client_id) FROM {{stream_price_lookup}}
