-- The rows of `source_codes` in sorted runs of 100.
SELECT batch_no, count(*) AS code_count, string_agg(hcpcs_cd, ', ' ORDER BY hcpcs_cd) AS codes,
       'Describe each of these HCPCS procedure codes for a patient. Answer with one JSON object and nothing else, '
           || 'from each code, exactly as given, to a description of at most 15 words.' || chr(10) || 'Codes: '
           || codes AS prompt
FROM (SELECT hcpcs_cd, (row_number() OVER (ORDER BY hcpcs_cd) - 1) // 100 AS batch_no FROM source_codes)
GROUP BY 1
