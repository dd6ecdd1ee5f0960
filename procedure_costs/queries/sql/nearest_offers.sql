WITH pairs AS (
    SELECT q.rndrng_prvdr_zip5, hcpcs_cd, rndrng_prvdr_st1, o.rndrng_prvdr_zip5 AS offer_zip,
           2 * 6371 * asin(sqrt(least(1, sin(radians(o.latitude - z.latitude) / 2) ** 2
               + cos(radians(z.latitude)) * cos(radians(o.latitude))
               * sin(radians(o.longitude - z.longitude) / 2) ** 2))) AS distance_km,
           estimated_average_payment
    FROM {{parts/questions}} q
    JOIN {{parts/places}} z ON z.place = q.rndrng_prvdr_zip5
    JOIN {{geocode_price_table}} o USING (hcpcs_cd)
    WHERE o.latitude IS NOT NULL
)
SELECT rndrng_prvdr_zip5, hcpcs_cd,
       row_number() OVER (PARTITION BY rndrng_prvdr_zip5, hcpcs_cd ORDER BY distance_km, rndrng_prvdr_st1)
           AS offer_rank,
       rndrng_prvdr_st1, offer_zip, distance_km, estimated_average_payment
FROM pairs
WHERE distance_km <= 25
QUALIFY offer_rank <= 3
