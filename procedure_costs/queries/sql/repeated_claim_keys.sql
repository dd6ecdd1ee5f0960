SELECT rndrng_npi, hcpcs_cd, count(*) AS claim_count,
       count(DISTINCT row(*COLUMNS(* EXCLUDE (src_order)))) AS version_count,
       min(src_order) AS first_src_order, max(src_order) AS last_src_order
FROM claims
WHERE rndrng_npi IS NOT NULL AND hcpcs_cd IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
