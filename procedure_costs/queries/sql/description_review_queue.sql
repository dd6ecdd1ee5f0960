SELECT hcpcs_cd,
       CASE WHEN description_count > 1 THEN 'conflict'
            WHEN catalog_rows > 0 THEN 'null_in_catalog'
            WHEN hcpcs_cd IN (SELECT unnest(requested_codes) FROM description_replies) THEN 'asked_in_vain'
            ELSE 'never_asked' END AS problem,
       coalesce(description_count, 0) AS description_count, price_rows,
       row_number() OVER (ORDER BY price_rows DESC, hcpcs_cd) AS priority
FROM {{code_coverage}} LEFT JOIN {{parts/chosen_descriptions}} USING (hcpcs_cd)
WHERE price_rows > 0 AND description_count IS DISTINCT FROM 1
