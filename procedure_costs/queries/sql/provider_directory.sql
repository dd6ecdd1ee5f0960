WITH cleaned AS {{clean_claims}},
names AS (SELECT rndrng_npi, arg_min(rndrng_prvdr_last_org_name, src_order) AS first_name FROM cleaned GROUP BY 1),
best AS (
    FROM {{geocode_providers}}
    QUALIFY row_number() OVER (
        PARTITION BY rndrng_npi ORDER BY matched_by != 'address', matched_by != 'zip', address_id
    ) = 1
)
SELECT rndrng_npi, hcpcs_cd, first_name AS rndrng_prvdr_last_org_name, address, latitude, longitude,
       coalesce(matched_by, 'none') AS matched_by, count(*) AS claim_count,
       avg(avg_sbmtd_chrg) AS avg_sbmtd_chrg, avg(avg_mdcr_alowd_amt) AS avg_mdcr_alowd_amt,
       avg(avg_mdcr_pymt_amt) AS avg_mdcr_pymt_amt, avg(estimated_average_payment) AS estimated_average_payment
FROM cleaned JOIN names USING (rndrng_npi) LEFT JOIN best USING (rndrng_npi)
GROUP BY 1, 2, 3, 4, 5, 6, 7
