SELECT hcpcs_cd, min(descr) AS descr, count(descr) AS description_count FROM {{merge_descriptions}} GROUP BY 1
