SELECT request_id, requested_at, client_id, rndrng_prvdr_st1,
       avg_sbmtd_chrg, avg_mdcr_alowd_amt, avg_mdcr_pymt_amt, estimated_average_payment
FROM (SELECT DISTINCT * FROM price_requests) JOIN {{build_price_table}} USING (rndrng_prvdr_zip5, hcpcs_cd)
