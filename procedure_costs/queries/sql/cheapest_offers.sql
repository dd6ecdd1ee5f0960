SELECT rndrng_prvdr_zip5, hcpcs_cd,
       row_number() OVER (question ORDER BY estimated_average_payment, rndrng_prvdr_st1) AS offer_rank,
       rndrng_prvdr_st1, rndrng_prvdr_last_org_name, estimated_average_payment,
       count(*) OVER question AS offer_count, max(estimated_average_payment) OVER question AS highest_share
FROM {{build_price_table}}
WINDOW question AS (PARTITION BY rndrng_prvdr_zip5, hcpcs_cd)
QUALIFY offer_rank <= 3
