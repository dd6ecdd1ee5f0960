SELECT *, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered_word
FROM (
    SELECT src_order, hcpcs_cd, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, string_split(description, ' ') AS words FROM {{parts/code_descriptions}})
)
