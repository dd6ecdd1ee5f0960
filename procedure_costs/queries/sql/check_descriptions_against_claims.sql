WITH wordings AS (
    SELECT hcpcs_cd, first(hcpcs_desc ORDER BY uses DESC, hcpcs_desc) AS claim_description, sum(uses)::BIGINT AS uses
    FROM (SELECT hcpcs_cd, hcpcs_desc, count(*) AS uses FROM claims WHERE hcpcs_desc IS NOT NULL GROUP BY 1, 2)
    GROUP BY 1
),
worded AS (
    SELECT *, list_distinct([lower(w) FOR w IN regexp_extract_all(short_description, '[A-Za-z0-9]+')]) AS said,
           [lower(w) FOR w IN regexp_extract_all(claim_description, '[A-Za-z0-9]+')] AS billed
    FROM {{parse_description_replies}} LEFT JOIN wordings USING (hcpcs_cd)
    WHERE short_description IS NOT NULL
)
SELECT hcpcs_cd, short_description, claim_description, coalesce(uses, 0) AS claim_count,
       CASE WHEN uses > 0 THEN len(list_intersect(said, billed)) / greatest(len(said), 1) END AS score,
       CASE WHEN score IS NULL THEN 'unchecked' WHEN score < 0.5 THEN 'doubtful' ELSE 'supported' END AS verdict
FROM worded
