WITH source_claims AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY delivered, src_order) AS src_order)
    FROM {{upsert_claim_deliveries}}
)
FROM {{parts/priced}}
