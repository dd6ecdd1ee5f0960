WITH source_codes AS (
    SELECT hcpcs_cd FROM {{clean_claims}}
    EXCEPT SELECT hcpc FROM code_catalog WHERE coalesce(long_description, short_description) IS NOT NULL
    EXCEPT SELECT hcpcs_cd FROM {{parse_description_replies}} WHERE short_description IS NOT NULL
)
FROM {{parts/batches}}
