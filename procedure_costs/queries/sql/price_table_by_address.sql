SELECT rndrng_prvdr_zip5, main_street, hcpcs_cd,
       avg(avg_sbmtd_chrg) AS avg_sbmtd_chrg, avg(avg_mdcr_alowd_amt) AS avg_mdcr_alowd_amt,
       avg(avg_mdcr_pymt_amt) AS avg_mdcr_pymt_amt, avg(estimated_average_payment) AS estimated_average_payment,
       count(DISTINCT rndrng_npi) AS provider_count
FROM {{clean_claims}} JOIN {{unify_street_spellings}} USING (rndrng_prvdr_zip5, rndrng_prvdr_st1)
GROUP BY 1, 2, 3
