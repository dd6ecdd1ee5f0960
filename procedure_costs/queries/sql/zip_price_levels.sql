WITH RECURSIVE sweeps AS (
    SELECT 0 AS sweep, rndrng_prvdr_zip5, hcpcs_cd, ln(avg_mdcr_alowd_amt) AS y, 0.0::DOUBLE AS zip_effect
    FROM {{clean_claims}}
    WHERE avg_mdcr_alowd_amt > 0 AND isfinite(avg_mdcr_alowd_amt)
    UNION ALL
    SELECT sweep + 1, rndrng_prvdr_zip5, hcpcs_cd, y, avg(y - code_effect) OVER (PARTITION BY rndrng_prvdr_zip5)
    FROM (SELECT *, avg(y - zip_effect) OVER (PARTITION BY hcpcs_cd) AS code_effect FROM sweeps WHERE sweep < 10)
)
SELECT rndrng_prvdr_zip5, count(*) AS claim_count, exp(any_value(zip_effect)) AS price_level
FROM sweeps
WHERE sweep = 10
GROUP BY 1
