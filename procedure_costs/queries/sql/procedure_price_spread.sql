SELECT hcpcs_cd, count(*) AS claim_count, min(estimated_average_payment) AS lowest_share,
       quantile_cont(estimated_average_payment, 0.25) AS q1_share,
       quantile_cont(estimated_average_payment, 0.5) AS median_share,
       quantile_cont(estimated_average_payment, 0.75) AS q3_share,
       max(estimated_average_payment) AS highest_share
FROM {{clean_claims}}
GROUP BY 1
