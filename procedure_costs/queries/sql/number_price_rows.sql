SELECT row_number() OVER (ORDER BY rndrng_prvdr_st1, hcpcs_cd) AS id, * FROM {{build_price_table}}
