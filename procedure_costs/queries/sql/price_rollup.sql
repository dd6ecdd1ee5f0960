SELECT area_level, hcpcs_cd,
       CASE WHEN area_level <> 'national' THEN rndrng_prvdr_state_abrvtn END AS rndrng_prvdr_state_abrvtn,
       CASE WHEN area_level = 'city' THEN rndrng_prvdr_city END AS rndrng_prvdr_city,
       count(*) AS claim_count, count(DISTINCT rndrng_npi) AS provider_count,
       avg(avg_sbmtd_chrg) AS avg_sbmtd_chrg, avg(avg_mdcr_alowd_amt) AS avg_mdcr_alowd_amt,
       avg(avg_mdcr_pymt_amt) AS avg_mdcr_pymt_amt, avg(estimated_average_payment) AS estimated_average_payment
FROM (SELECT *, unnest(['city', 'state', 'national']) AS area_level FROM {{clean_claims}})
GROUP BY 1, 2, 3, 4
