SELECT batch_id, entry.key AS hcpcs_cd, entry.value ->> '$' AS description, entry.type = 'VARCHAR' AS is_text
FROM {{parts/repaired_replies}} reply, LATERAL json_each(CASE WHEN accepted THEN repaired ELSE '{}' END) entry
QUALIFY row_number() OVER (PARTITION BY batch_id, entry.key ORDER BY entry.id DESC) = 1
