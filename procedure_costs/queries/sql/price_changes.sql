SELECT rndrng_prvdr_st1, hcpcs_cd,
       CASE WHEN o.provider_count IS NULL THEN 'added'
            WHEN n.provider_count IS NULL THEN 'removed'
            WHEN n.estimated_average_payment - o.estimated_average_payment > 0.001 THEN 'dearer'
            WHEN o.estimated_average_payment - n.estimated_average_payment > 0.001 THEN 'cheaper' END AS change_kind,
       o.estimated_average_payment AS old_share, n.estimated_average_payment AS new_share,
       o.provider_count AS old_providers, n.provider_count AS new_providers
FROM {{build_price_table}} o FULL JOIN {{refresh_prices_incrementally}} n USING (rndrng_prvdr_st1, hcpcs_cd)
WHERE change_kind IS NOT NULL
