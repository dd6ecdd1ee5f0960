SELECT hcpcs_cd,
       coalesce(nullif(trim(description, ' '), ''), nullif(trim(hcpcs_description, ' '), ''), hcpcs_cd) AS label,
       CASE WHEN trim(description, ' ') <> '' THEN 'dictionary'
            WHEN trim(hcpcs_description, ' ') <> '' THEN 'reconciled' ELSE 'code' END AS label_source,
       count(*) AS price_rows, count(DISTINCT rndrng_prvdr_zip5) AS zip_count,
       min(estimated_average_payment) AS lowest_share, max(estimated_average_payment) AS highest_share
FROM {{reconcile_descriptions}} LEFT JOIN {{build_code_dictionary}} USING (hcpcs_cd)
GROUP BY 1, 2, 3
