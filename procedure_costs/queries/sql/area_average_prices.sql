WITH clean AS {{clean_claims}},
asked_zips AS MATERIALIZED (FROM {{parts/places}} WHERE place IN (SELECT rndrng_prvdr_zip5 FROM price_requests)),
billed_zips AS MATERIALIZED (FROM {{parts/places}} WHERE place IN (SELECT rndrng_prvdr_zip5 FROM clean)),
neighbours AS MATERIALIZED (
    SELECT a.place AS asked, b.place AS near
    FROM asked_zips a JOIN billed_zips b
      ON 2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
          + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 15
)
SELECT q.rndrng_prvdr_zip5, q.hcpcs_cd, count(near) AS claim_count, count(DISTINCT rndrng_npi) AS provider_count,
       count(DISTINCT near) AS zip_count,
       avg(avg_sbmtd_chrg) AS avg_sbmtd_chrg, avg(avg_mdcr_alowd_amt) AS avg_mdcr_alowd_amt,
       avg(avg_mdcr_pymt_amt) AS avg_mdcr_pymt_amt, avg(estimated_average_payment) AS estimated_average_payment
FROM {{parts/questions}} q
LEFT JOIN (neighbours JOIN clean c ON c.rndrng_prvdr_zip5 = near)
       ON asked = q.rndrng_prvdr_zip5 AND c.hcpcs_cd = q.hcpcs_cd
WHERE q.rndrng_prvdr_zip5 IN (SELECT place FROM {{parts/places}})
GROUP BY 1, 2
