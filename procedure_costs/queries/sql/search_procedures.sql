WITH phrases AS (
    SELECT src_order AS phrase_id,
           list_distinct([lower(word) FOR word IN regexp_extract_all(description, '[A-Za-z0-9]+')]) AS words
    FROM code_list
),
entries AS (
    SELECT hcpcs_cd, list_distinct([lower(word) FOR word IN regexp_extract_all(description, '[A-Za-z0-9]+')]) AS words
    FROM {{build_code_dictionary}}
),
scores AS (
    SELECT phrase_id, hcpcs_cd, len(list_intersect(p.words, e.words)) / len(list_distinct(p.words || e.words)) AS score
    FROM phrases p JOIN entries e ON list_has_any(p.words, e.words)
)
SELECT phrase_id, row_number() OVER (PARTITION BY phrase_id ORDER BY score DESC, hcpcs_cd) AS match_rank,
       hcpcs_cd, score
FROM scores
QUALIFY match_rank <= 5
