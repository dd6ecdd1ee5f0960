SELECT hcpcs_cd, CASE WHEN c.n IS NULL THEN 'missing' WHEN p.n IS NULL THEN 'unused' ELSE 'covered' END AS status,
       coalesce(p.n, 0) AS price_rows, coalesce(c.n, 0) AS catalog_rows
FROM (SELECT hcpcs_cd, count(*) AS n FROM {{build_price_table}} GROUP BY 1) p
FULL JOIN (SELECT hcpc AS hcpcs_cd, count(*) AS n FROM code_catalog WHERE hcpc IS NOT NULL GROUP BY 1) c
    USING (hcpcs_cd)
