WITH cells AS (
    SELECT column_name, CASE WHEN column_name SIMILAR TO 'tot_srvcs|avg_.*'
                             THEN nullif(value::DOUBLE + 0.0, 'NaN'::DOUBLE)::VARCHAR ELSE value END AS value, src_order
    FROM (SELECT src_order, COLUMNS(* EXCLUDE (src_order))::VARCHAR FROM claims)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (src_order))))
)
SELECT column_name, count(src_order) FILTER (value IS NULL) AS missing_rows,
       count(*) FILTER (value IS NULL AND filled = 12) AS sole_cause_rows, count(DISTINCT value) AS distinct_values
FROM (SELECT column_name FROM (DESCRIBE claims) WHERE column_name <> 'src_order')
LEFT JOIN (SELECT *, count(value) OVER (PARTITION BY src_order) AS filled FROM cells) USING (column_name)
GROUP BY 1
