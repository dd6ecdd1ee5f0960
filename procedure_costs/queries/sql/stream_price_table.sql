FROM {{build_price_table}}
