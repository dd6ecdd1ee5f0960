FROM {{build_price_table}} WHERE provider_count >= 3
