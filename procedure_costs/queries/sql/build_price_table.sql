WITH source_claims AS (FROM claims)
FROM {{parts/priced}}
