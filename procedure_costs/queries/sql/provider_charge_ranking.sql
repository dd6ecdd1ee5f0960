SELECT *, rank() OVER (PARTITION BY rndrng_prvdr_state_abrvtn ORDER BY charge_ratio DESC) AS state_rank
FROM (
    SELECT rndrng_prvdr_state_abrvtn, rndrng_npi,
           first(rndrng_prvdr_last_org_name ORDER BY src_order) AS rndrng_prvdr_last_org_name, count(*) AS claim_count,
           sum(tot_srvcs * avg_sbmtd_chrg) AS total_submitted, sum(tot_srvcs * avg_mdcr_alowd_amt) AS total_allowed,
           total_submitted / total_allowed AS charge_ratio
    FROM {{clean_claims}}
    WHERE tot_srvcs > 0 AND avg_sbmtd_chrg > 0 AND avg_mdcr_alowd_amt > 0
    GROUP BY 1, 2
)
