WITH source_claims AS (FROM claims), prices AS {{parts/priced}}
SELECT count(*) AS input_rows, 14::BIGINT AS column_count,
       count(*) FILTER (reason = 'incomplete') AS incomplete_rows,
       count(*) FILTER (reason = 'placeholder_zip') AS placeholder_zip_rows,
       count(*) FILTER (reason = 'listed_code') AS listed_code_rows,
       count(*) FILTER (reason IS NULL) AS kept_rows,
       (SELECT count(*) FROM prices) AS group_count,
       (SELECT count(*) FROM prices WHERE provider_count >= 3) AS multi_provider_groups
FROM {{parts/judged_claims}}
