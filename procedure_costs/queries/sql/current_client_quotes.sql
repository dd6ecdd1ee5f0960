SELECT client_id, request_id, rndrng_prvdr_st1,
       avg_sbmtd_chrg, avg_mdcr_alowd_amt, avg_mdcr_pymt_amt, estimated_average_payment
FROM {{stream_latest_request}} JOIN {{build_price_table}} USING (rndrng_prvdr_zip5, hcpcs_cd)
UNION ALL
SELECT DISTINCT client_id, NULL, NULL, 0, 0, 0, 0
FROM price_requests ANTI JOIN {{stream_latest_request}} USING (client_id)
WHERE client_id IS NOT NULL
