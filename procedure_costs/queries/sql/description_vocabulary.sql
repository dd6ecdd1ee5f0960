SELECT word, count(*) AS occurrences, count(DISTINCT hcpcs_cd) AS code_count,
       CASE WHEN word IN (SELECT token FROM {{parts/tokens}}) THEN 'expands'
            WHEN trim(lowered_word, '",.') IN (SELECT lowered_token FROM {{parts/tokens}}) THEN 'blocked'
            ELSE 'no_entry' END AS status
FROM {{parts/description_words}}
WHERE word <> ''
GROUP BY word, lowered_word
