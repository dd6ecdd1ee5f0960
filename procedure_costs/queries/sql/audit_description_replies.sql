SELECT batch_id, len(list_distinct(any_value(requested_codes))) AS requested,
       count(description) FILTER (list_contains(requested_codes, hcpcs_cd)) AS answered,
       requested - answered AS unanswered,
       count(hcpcs_cd) FILTER (NOT list_contains(requested_codes, hcpcs_cd)) AS volunteered,
       count(*) FILTER (is_text AND len(regexp_extract_all(description, '[^ \t\r\n]+')) > 15) AS too_long
FROM {{parts/repaired_replies}} LEFT JOIN {{parts/reply_entries}} USING (batch_id)
WHERE accepted
GROUP BY 1
