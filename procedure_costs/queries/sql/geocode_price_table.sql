SELECT rndrng_prvdr_st1, hcpcs_cd, rndrng_prvdr_zip5, estimated_average_payment,
       coalesce(exact.latitude, centre.latitude) AS latitude, coalesce(exact.longitude, centre.longitude) AS longitude,
       CASE WHEN exact.place IS NOT NULL THEN 'address' WHEN centre.place IS NOT NULL THEN 'zip' ELSE 'none' END
           AS matched_by
FROM {{build_price_table}}
LEFT JOIN {{parts/places}} exact ON exact.place = concat_ws(', ', nullif(rndrng_prvdr_st1, ''),
    nullif(rndrng_prvdr_city, ''), nullif(rndrng_prvdr_state_abrvtn, ''), rndrng_prvdr_zip5)
LEFT JOIN {{parts/places}} centre ON centre.place = rndrng_prvdr_zip5
