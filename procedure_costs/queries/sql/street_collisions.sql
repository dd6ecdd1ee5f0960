SELECT rndrng_prvdr_st1, hcpcs_cd, c.rndrng_prvdr_zip5 AS hidden_zip, p.rndrng_prvdr_zip5 AS published_zip,
       count(*) AS claim_count, count(DISTINCT rndrng_npi) AS provider_count,
       avg(c.estimated_average_payment) AS hidden_share, p.estimated_average_payment AS published_share
FROM {{clean_claims}} c JOIN {{build_price_table}} p USING (rndrng_prvdr_st1, hcpcs_cd)
WHERE c.rndrng_prvdr_zip5 <> p.rndrng_prvdr_zip5
GROUP BY ALL
