WITH source_claims AS (FROM claims)
SELECT src_order, reason, missing_columns, rndrng_npi, rndrng_prvdr_zip5, hcpcs_cd
FROM {{parts/judged_claims}}
WHERE reason IS NOT NULL
