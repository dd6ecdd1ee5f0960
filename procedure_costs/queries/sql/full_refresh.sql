SELECT 'zip_stats_df' AS table_name, count(*) AS row_count, count(hcpcs_description) AS filled_count
FROM {{reconcile_descriptions}}
UNION ALL SELECT 'hcpcs_reference', count(*), count(hcpc) FROM code_catalog
UNION ALL SELECT 'hcpcs_generated', count(*), count(short_description) FROM {{parse_description_replies}}
UNION ALL SELECT 'hcpcs_full', count(*), count(descr) FROM {{merge_descriptions}}
UNION ALL SELECT 'code_dictionary', count(*), count(description) FROM {{build_code_dictionary}}
UNION ALL SELECT 'provider_locations', count(*), count(latitude) FROM {{geocode_providers}}
