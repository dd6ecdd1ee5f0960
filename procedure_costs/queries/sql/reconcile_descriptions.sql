SELECT p.*, descr AS hcpcs_description
FROM {{build_price_table}} p LEFT JOIN {{parts/chosen_descriptions}} USING (hcpcs_cd)
