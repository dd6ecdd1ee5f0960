WITH pools AS (
    SELECT hcpcs_cd, level, [rndrng_prvdr_zip5, left(rndrng_prvdr_zip5, 3), ''][level] AS area,
           count(DISTINCT rndrng_npi) AS provider_count,
           avg(COLUMNS('^avg_|^estimated_'))
    FROM (SELECT *, unnest([1, 2, 3]) AS level FROM {{clean_claims}})
    GROUP BY 1, 2, 3
    HAVING provider_count >= 3
)
SELECT q.*, coalesce(['zip', 'zip3', 'national'][level], 'none') AS area_level, provider_count,
       avg_sbmtd_chrg, avg_mdcr_alowd_amt, avg_mdcr_pymt_amt, estimated_average_payment
FROM {{parts/questions}} q
LEFT JOIN pools p ON p.hcpcs_cd = q.hcpcs_cd AND area = [rndrng_prvdr_zip5, left(rndrng_prvdr_zip5, 3), ''][level]
QUALIFY row_number() OVER (PARTITION BY rndrng_prvdr_zip5, q.hcpcs_cd ORDER BY level) = 1
