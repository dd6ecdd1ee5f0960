-- Every row of `source_claims` with its padded ZIP and the first cleaning rule that it fails.
-- NaN is recognised by its text, since DuckDB can optimise `isnan` away beside a filter on the same column.
SELECT * EXCLUDE (stripped),
       CASE WHEN length(stripped) >= 5 THEN stripped
            WHEN stripped[1] IN ('+', '-') THEN stripped[1] || lpad(stripped[2:], 4, '0')
            ELSE lpad(stripped, 5, '0') END AS padded_zip,
       CASE WHEN missing_columns <> '' THEN 'incomplete'
            WHEN stripped IN ('99999', '000000') THEN 'placeholder_zip'
            WHEN hcpcs_cd IN (SELECT hcpcs_code FROM code_list) THEN 'listed_code' END AS reason
FROM (
    SELECT *,
           regexp_replace(rndrng_prvdr_zip5, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
           concat_ws(',',
               CASE WHEN rndrng_npi IS NULL THEN 'rndrng_npi' END,
               CASE WHEN rndrng_prvdr_last_org_name IS NULL THEN 'rndrng_prvdr_last_org_name' END,
               CASE WHEN rndrng_prvdr_st1 IS NULL THEN 'rndrng_prvdr_st1' END,
               CASE WHEN rndrng_prvdr_city IS NULL THEN 'rndrng_prvdr_city' END,
               CASE WHEN rndrng_prvdr_state_abrvtn IS NULL THEN 'rndrng_prvdr_state_abrvtn' END,
               CASE WHEN rndrng_prvdr_zip5 IS NULL THEN 'rndrng_prvdr_zip5' END,
               CASE WHEN hcpcs_cd IS NULL THEN 'hcpcs_cd' END,
               CASE WHEN hcpcs_desc IS NULL THEN 'hcpcs_desc' END,
               CASE WHEN tot_benes IS NULL THEN 'tot_benes' END,
               CASE WHEN tot_srvcs IS NULL OR tot_srvcs::VARCHAR LIKE '%nan'
                    THEN 'tot_srvcs' END,
               CASE WHEN avg_sbmtd_chrg IS NULL OR avg_sbmtd_chrg::VARCHAR LIKE '%nan'
                    THEN 'avg_sbmtd_chrg' END,
               CASE WHEN avg_mdcr_alowd_amt IS NULL OR avg_mdcr_alowd_amt::VARCHAR LIKE '%nan'
                    THEN 'avg_mdcr_alowd_amt' END,
               CASE WHEN avg_mdcr_pymt_amt IS NULL OR avg_mdcr_pymt_amt::VARCHAR LIKE '%nan'
                    THEN 'avg_mdcr_pymt_amt' END
           ) AS missing_columns
    FROM source_claims
)
