SELECT row_number() OVER (ORDER BY src_order) AS sort_position, *
FROM {{clean_claims}}
QUALIFY sort_position <= 5
