SELECT hcpcs_cd, arg_max(expanded, src_order) AS description FROM {{expand_abbreviations}} GROUP BY 1
