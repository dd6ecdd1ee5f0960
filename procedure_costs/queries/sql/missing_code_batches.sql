WITH source_codes AS (FROM {{code_coverage}} WHERE status = 'missing')
FROM {{parts/batches}}
