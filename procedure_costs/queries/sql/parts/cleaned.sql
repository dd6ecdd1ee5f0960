SELECT * EXCLUDE (missing_columns, padded_zip, reason) REPLACE (padded_zip AS rndrng_prvdr_zip5),
       avg_mdcr_alowd_amt - avg_mdcr_pymt_amt AS estimated_average_payment
FROM {{parts/judged_claims}}
WHERE reason IS NULL
