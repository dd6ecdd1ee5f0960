SELECT rndrng_prvdr_zip5, hcpcs_cd, coalesce(sum(weight), 0) AS total_services,
       sum(weight * avg_sbmtd_chrg) / sum(weight) AS avg_sbmtd_chrg,
       sum(weight * avg_mdcr_alowd_amt) / sum(weight) AS avg_mdcr_alowd_amt,
       sum(weight * avg_mdcr_pymt_amt) / sum(weight) AS avg_mdcr_pymt_amt,
       sum(weight * estimated_average_payment) / sum(weight) AS estimated_average_payment,
       avg(estimated_average_payment) AS unweighted_share
FROM (SELECT *, CASE WHEN tot_srvcs > 0 THEN tot_srvcs END AS weight FROM {{clean_claims}})
GROUP BY 1, 2
