WITH source_claims AS (SELECT *, avg_mdcr_alowd_amt - avg_mdcr_pymt_amt AS estimated_average_payment FROM claims)
SELECT padded_zip AS rndrng_prvdr_zip5, hcpcs_cd,
       (SELECT description FROM code_list l WHERE hcpcs_code = hcpcs_cd ORDER BY l.src_order DESC LIMIT 1)
           AS description,
       avg(avg_sbmtd_chrg) AS avg_sbmtd_chrg, avg(avg_mdcr_alowd_amt) AS avg_mdcr_alowd_amt,
       avg(avg_mdcr_pymt_amt) AS avg_mdcr_pymt_amt, avg(estimated_average_payment) AS estimated_average_payment,
       count(DISTINCT rndrng_npi) AS provider_count
FROM {{parts/judged_claims}}
WHERE reason = 'listed_code' AND padded_zip <> '00000'
GROUP BY padded_zip, hcpcs_cd
