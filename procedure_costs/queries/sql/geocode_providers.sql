SELECT address_id, rndrng_npi, address,
       coalesce(exact.latitude, centre.latitude) AS latitude, coalesce(exact.longitude, centre.longitude) AS longitude,
       CASE WHEN exact.place IS NOT NULL THEN 'address' WHEN centre.place IS NOT NULL THEN 'zip' ELSE 'none' END
           AS matched_by,
       CASE WHEN matched_by = 'none' THEN 'Unable to geocode' END AS error
FROM {{parts/addresses}}
LEFT JOIN {{parts/places}} exact ON exact.place = address
LEFT JOIN {{parts/places}} centre ON centre.place = zip
