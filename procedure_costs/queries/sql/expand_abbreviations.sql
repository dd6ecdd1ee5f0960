SELECT src_order, hcpcs_cd, string_agg(' ' || coalesce(expansion, word), '' ORDER BY place) AS expanded,
       count(expansion) AS replaced_words
FROM {{parts/description_words}}
LEFT JOIN (SELECT token, arg_max(expansion, src_order) AS expansion FROM {{parts/tokens}} GROUP BY 1) ON word = token
GROUP BY 1, 2
