SELECT hcpcs_cd, CASE WHEN p.hcpcs_cd IS NULL THEN 'remove' WHEN d.hcpcs_cd IS NULL THEN 'add' ELSE 'keep' END
           AS action,
       description
FROM {{build_code_dictionary}} d FULL JOIN (SELECT DISTINCT hcpcs_cd FROM {{clean_claims}}) p USING (hcpcs_cd)
