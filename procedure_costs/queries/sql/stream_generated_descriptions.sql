SELECT hcpcs_cd, last(description ORDER BY batch_id) AS short_description, max(batch_id) AS batch_id,
       count(*) AS reply_count
FROM {{parts/reply_entries}}
GROUP BY 1
