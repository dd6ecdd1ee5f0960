WITH loaded AS {{load_claim_files}},
held AS (
    SELECT rndrng_npi, hcpcs_cd, file_name FROM loaded UNION ALL SELECT rndrng_npi, hcpcs_cd, NULL FROM claims
),
fates AS (
    SELECT file_name,
           EXISTS (FROM held e WHERE e.rndrng_npi = h.rndrng_npi AND e.hcpcs_cd = h.hcpcs_cd
                   AND (e.file_name IS NULL OR e.file_name < h.file_name)) AS replaces,
           (SELECT min(l.file_name) FROM loaded l WHERE l.rndrng_npi = h.rndrng_npi AND l.hcpcs_cd = h.hcpcs_cd
            AND (h.file_name IS NULL OR l.file_name > h.file_name)) AS removed_by
    FROM held h
    WHERE rndrng_npi IS NOT NULL AND hcpcs_cd IS NOT NULL
)
SELECT name AS file_name,
       (SELECT count(*) FROM {{rejected_claim_lines}} r WHERE r.file_name = name) AS rejected_lines,
       (SELECT count(*) FROM loaded l WHERE l.file_name = name) AS loaded_rows,
       (SELECT count(*) FROM loaded l WHERE l.file_name = name AND (rndrng_npi IS NULL OR hcpcs_cd IS NULL))
           AS keyless_rows,
       (SELECT count(*) FROM fates f WHERE f.file_name = name AND NOT replaces) AS inserted_rows,
       (SELECT count(*) FROM fates f WHERE f.file_name = name AND replaces) AS replacing_rows,
       (SELECT count(*) FROM fates WHERE removed_by = name) AS replaced_rows,
       (SELECT count(removed_by) FROM fates f WHERE f.file_name = name) AS lost_rows,
       (SELECT count(*) FROM fates f WHERE f.file_name = name AND removed_by IS NULL) AS surviving_rows
FROM (SELECT DISTINCT file_name AS name FROM claim_csv_lines)
