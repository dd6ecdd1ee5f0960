SELECT client_id, request_id, requested_at, rndrng_prvdr_zip5, hcpcs_cd
FROM price_requests
WHERE client_id IS NOT NULL AND rndrng_prvdr_zip5 IS NOT NULL AND hcpcs_cd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY requested_at DESC, request_id DESC) = 1
