FROM (
    SELECT true AS delivered, * FROM {{load_claim_files}} WHERE rndrng_npi IS NOT NULL AND hcpcs_cd IS NOT NULL
    UNION ALL BY NAME
    SELECT false AS delivered, * FROM claims
)
QUALIFY file_name IS NOT DISTINCT FROM max(file_name) OVER (PARTITION BY rndrng_npi, hcpcs_cd)
