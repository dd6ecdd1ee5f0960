WITH from_service AS {{parse_description_replies}}
SELECT DISTINCT coalesce(c.hcpc, g.hcpcs_cd) AS hcpcs_cd,
       coalesce(c.long_description, c.short_description, g.short_description) AS descr
FROM code_catalog c FULL JOIN from_service g ON c.hcpc = g.hcpcs_cd
WHERE c.src_order IS NOT NULL OR NOT EXISTS (FROM code_catalog WHERE hcpc IS NULL)
