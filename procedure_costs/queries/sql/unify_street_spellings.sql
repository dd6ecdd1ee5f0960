WITH RECURSIVE streets AS (
    SELECT rndrng_prvdr_zip5 AS zip, rndrng_prvdr_st1 AS street, count(*) AS claim_count,
           trim(regexp_replace(translate(street, 'abcdefghijklmnopqrstuvwxyz.', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                               ' +', ' ', 'g'), ' ') AS plain
    FROM {{clean_claims}}
    GROUP BY 1, 2
),
links AS (
    SELECT a.zip, a.street, b.street AS other
    FROM streets a JOIN streets b ON a.zip = b.zip AND split_part(a.plain, ' ', 1) = split_part(b.plain, ' ', 1)
    WHERE list_bool_or([a.plain[:i] = b.plain[:i]
                        AND (a.plain[i + 2:] IN (b.plain[i + 1:], b.plain[i + 2:]) OR a.plain[i + 1:] = b.plain[i + 2:])
                        FOR i IN range(length(a.plain) + 1)])
),
reach AS (
    SELECT zip, street, street AS other FROM streets
    UNION
    SELECT r.zip, r.street, l.other FROM reach r JOIN links l ON r.zip = l.zip AND r.other = l.street
)
SELECT s.zip AS rndrng_prvdr_zip5, s.street AS rndrng_prvdr_st1, s.claim_count,
       first(o.street ORDER BY o.claim_count DESC, o.street) AS main_street, count(*) AS spelling_count
FROM streets s JOIN reach r USING (zip, street) JOIN streets o ON o.zip = s.zip AND o.street = r.other
GROUP BY 1, 2, 3
