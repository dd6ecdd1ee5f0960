SELECT src_order, c.hcpcs_cd, CASE WHEN d.hcpcs_cd IS NULL THEN hcpcs_desc ELSE descr END AS hcpcs_desc,
       d.hcpcs_cd IS NOT NULL AS matched
FROM claims c LEFT JOIN {{parts/chosen_descriptions}} d ON c.hcpcs_cd = d.hcpcs_cd
