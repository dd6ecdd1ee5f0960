SELECT rndrng_prvdr_st1, hcpcs_cd,
       avg(avg_sbmtd_chrg) AS avg_sbmtd_chrg, avg(avg_mdcr_alowd_amt) AS avg_mdcr_alowd_amt,
       avg(avg_mdcr_pymt_amt) AS avg_mdcr_pymt_amt, avg(estimated_average_payment) AS estimated_average_payment,
       count(DISTINCT rndrng_npi) AS provider_count,
       first(rndrng_prvdr_zip5 ORDER BY src_order) AS rndrng_prvdr_zip5,
       first(rndrng_prvdr_city ORDER BY src_order) AS rndrng_prvdr_city,
       first(rndrng_prvdr_state_abrvtn ORDER BY src_order) AS rndrng_prvdr_state_abrvtn,
       first(rndrng_prvdr_last_org_name ORDER BY src_order) AS rndrng_prvdr_last_org_name
FROM {{parts/cleaned}}
GROUP BY 1, 2
