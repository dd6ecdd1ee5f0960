SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_row,
       floor(longitude * cells_per_degree)::BIGINT AS cell_col, hcpcs_cd, count(*) AS offer_count,
       min(estimated_average_payment) AS lowest_share, avg(estimated_average_payment) AS mean_share,
       max(estimated_average_payment) AS highest_share
FROM (SELECT *, unnest([1, 4, 16]::BIGINT[]) AS cells_per_degree FROM {{geocode_price_table}})
WHERE latitude IS NOT NULL
GROUP BY 1, 2, 3, 4
