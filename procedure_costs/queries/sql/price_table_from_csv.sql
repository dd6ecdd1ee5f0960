WITH source_claims AS {{load_claim_files}}
FROM {{parts/priced}}
