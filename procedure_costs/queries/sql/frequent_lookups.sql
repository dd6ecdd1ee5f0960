SELECT rndrng_prvdr_zip5, hcpcs_cd, count(DISTINCT request_id) AS request_estimate,
       (sum(count(DISTINCT request_id)) OVER ())::BIGINT AS total_requests
FROM price_requests
WHERE rndrng_prvdr_zip5 IS NOT NULL AND hcpcs_cd IS NOT NULL
GROUP BY 1, 2
QUALIFY request_estimate >= total_requests / 5000
