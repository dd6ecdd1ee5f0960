SELECT avg_sbmtd_chrg, avg_mdcr_alowd_amt, avg_mdcr_pymt_amt, estimated_average_payment
FROM {{build_price_table}}
WHERE rndrng_prvdr_zip5 = '02198' AND hcpcs_cd = 'Y4100'
