WITH short_words AS (
    SELECT DISTINCT hcpcs_cd, lower(unnest(regexp_extract_all(description, '[A-Za-z]+'))) AS word
    FROM {{parts/code_descriptions}}
),
full_words AS (SELECT DISTINCT hcpcs_cd, lower(unnest(regexp_extract_all(hcpcs_desc, '[A-Za-z]+'))) AS word FROM claims)
SELECT s.word AS token, f.word AS expansion, count(*) AS support,
       s.word IN (SELECT a.token FROM abbreviations a) AS known
FROM (FROM short_words EXCEPT FROM full_words) s JOIN full_words f USING (hcpcs_cd)
WHERE length(s.word) >= 3 AND f.word LIKE regexp_replace(s.word, '.', '\0%', 'g')
GROUP BY s.word, f.word
HAVING support >= 2
QUALIFY row_number() OVER (PARTITION BY s.word ORDER BY support DESC, f.word) = 1
