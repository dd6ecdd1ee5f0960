SELECT batch_id, CASE WHEN response_text IS NULL THEN 'call_failed' ELSE 'unparsable' END AS reason,
       left(repaired, 200) AS excerpt, len(requested_codes) AS requested_count
FROM {{parts/repaired_replies}}
WHERE NOT accepted
