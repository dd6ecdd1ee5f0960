SELECT DISTINCT rndrng_prvdr_zip5, hcpcs_cd
FROM price_requests
WHERE rndrng_prvdr_zip5 IS NOT NULL AND hcpcs_cd IS NOT NULL
