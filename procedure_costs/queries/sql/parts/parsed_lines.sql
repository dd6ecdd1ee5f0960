WITH split AS (
    SELECT *, src_order = min(src_order) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*)?,)*')
                THEN [CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
                      FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*)?,')]
           END AS fields
    FROM claim_csv_lines
),
headers AS (
    SELECT file_name, len(fields) AS width,
           [list_position([CASE WHEN strlen(f) = length(f) THEN lower(f) END FOR f IN fields], name) FOR name IN [
               'rndrng_npi', 'rndrng_prvdr_last_org_name', 'rndrng_prvdr_st1',
               'rndrng_prvdr_city', 'rndrng_prvdr_state_abrvtn', 'rndrng_prvdr_zip5',
               'hcpcs_cd', 'hcpcs_desc', 'tot_benes', 'tot_srvcs', 'avg_sbmtd_chrg',
               'avg_mdcr_alowd_amt', 'avg_mdcr_pymt_amt'
           ]] AS positions
    FROM split
    WHERE is_header
),
picked AS (
    SELECT *,
           [CASE WHEN NOT list_contains(
                ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#NA', '#N/A',
                 '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'], fields[p]) THEN fields[p] END
            FOR p IN positions] AS texts
    FROM split JOIN headers USING (file_name)
    WHERE NOT is_header AND line_text <> ''
)
SELECT src_order, file_name,
       TRY_CAST(texts[1] AS BIGINT) AS rndrng_npi,
       texts[2] AS rndrng_prvdr_last_org_name,
       texts[3] AS rndrng_prvdr_st1,
       texts[4] AS rndrng_prvdr_city,
       texts[5] AS rndrng_prvdr_state_abrvtn,
       texts[6] AS rndrng_prvdr_zip5,
       texts[7] AS hcpcs_cd,
       texts[8] AS hcpcs_desc,
       TRY_CAST(texts[9] AS BIGINT) AS tot_benes,
       TRY_CAST(texts[10] AS DOUBLE) AS tot_srvcs,
       TRY_CAST(texts[11] AS DOUBLE) AS avg_sbmtd_chrg,
       TRY_CAST(texts[12] AS DOUBLE) AS avg_mdcr_alowd_amt,
       TRY_CAST(texts[13] AS DOUBLE) AS avg_mdcr_pymt_amt,
       CASE WHEN list_count(positions) < 13 THEN 'missing_column'
            WHEN fields IS NULL OR len(fields) <> width THEN 'malformed'
            WHEN len([t FOR t IN [texts[1], texts[9]]
                      IF t IS NOT NULL
                     AND (NOT regexp_full_match(t, ' *[+-]?[0-9]+ *') OR TRY_CAST(t AS BIGINT) IS NULL)]) > 0
              OR len([t FOR t IN texts[10:]
                      IF NOT regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')]) > 0
            THEN 'bad_number' END AS reason,
       line_text
FROM picked
