SELECT src_order, hcpcs_cd, trim(string_agg(coalesce(expansion, word), ' ' ORDER BY place), ' ') AS expanded
FROM {{parts/description_words}}
LEFT JOIN (SELECT lowered_token, arg_max(expansion, src_order) AS expansion FROM {{parts/tokens}} GROUP BY 1)
       ON lowered_word = lowered_token
GROUP BY 1, 2
