WITH clean AS {{clean_claims}},
quartiles AS (
    SELECT hcpcs_cd, quantile_cont(avg_sbmtd_chrg, 0.25) AS q1, quantile_cont(avg_sbmtd_chrg, 0.75) AS q3
    FROM clean
    GROUP BY 1
    HAVING count(*) >= 10
)
SELECT src_order, rndrng_npi, hcpcs_cd, avg_sbmtd_chrg,
       q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence,
       CASE WHEN avg_sbmtd_chrg < lower_fence THEN 'low' ELSE 'high' END AS side
FROM clean JOIN quartiles USING (hcpcs_cd)
WHERE avg_sbmtd_chrg NOT BETWEEN lower_fence AND upper_fence
