SELECT date_trunc('hour', requested_at) AS hour_start, hcpcs_cd, count(*) AS request_count,
       count(*) - count(offered) AS unanswered_count
FROM (SELECT DISTINCT * FROM price_requests WHERE rndrng_prvdr_zip5 IS NOT NULL AND hcpcs_cd IS NOT NULL)
LEFT JOIN (SELECT DISTINCT rndrng_prvdr_zip5, hcpcs_cd, true AS offered FROM {{build_price_table}})
    USING (rndrng_prvdr_zip5, hcpcs_cd)
GROUP BY 1, 2
