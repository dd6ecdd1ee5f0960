WITH offered AS (
    SELECT rndrng_prvdr_zip5 AS zip, hcpcs_cd AS code, count(*) AS streets FROM {{build_price_table}} GROUP BY 1, 2
),
tidied AS (
    SELECT DISTINCT request_id, rndrng_prvdr_zip5, hcpcs_cd,
           regexp_replace(rndrng_prvdr_zip5, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
           CASE WHEN length(stripped) >= 5 THEN stripped
                WHEN stripped[1] IN ('+', '-') THEN stripped[1] || lpad(stripped[2:], 4, '0')
                ELSE lpad(stripped, 5, '0') END AS tidy_zip,
           translate(regexp_replace(hcpcs_cd, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy_code
    FROM price_requests
)
SELECT request_id,
       CASE WHEN rndrng_prvdr_zip5 IS NULL OR hcpcs_cd IS NULL THEN 'incomplete'
            WHEN streets > 0 THEN 'answered'
            WHEN EXISTS (FROM offered o WHERE o.zip = tidy_zip AND o.code = tidy_code) THEN 'fixable'
            WHEN tidy_code IN (SELECT hcpcs_code FROM code_list) THEN 'listed_code'
            WHEN tidy_code NOT IN (SELECT code FROM offered) THEN 'unknown_code'
            WHEN tidy_zip NOT IN (SELECT zip FROM offered) THEN 'unknown_zip'
            ELSE 'not_offered' END AS outcome,
       coalesce(streets, 0) AS match_count
FROM tidied LEFT JOIN offered ON zip = rndrng_prvdr_zip5 AND code = hcpcs_cd
