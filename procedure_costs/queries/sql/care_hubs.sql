WITH RECURSIVE practices AS (FROM {{geocode_providers}} WHERE matched_by = 'address'),
points AS (SELECT latitude, longitude, min(address_id) AS id FROM practices GROUP BY 1, 2),
links AS (
    SELECT a.id AS source, b.id AS target
    FROM points a JOIN points b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE 2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
          + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 1
),
reach AS (
    SELECT source AS id, source AS origin FROM links GROUP BY source HAVING source = min(target)
    UNION
    SELECT target, origin FROM reach JOIN links ON source = id WHERE origin < target
)
SELECT address_id, hub_id, count(*) OVER hub AS hub_rows, count(DISTINCT rndrng_npi) OVER hub AS hub_providers
FROM practices JOIN points USING (latitude, longitude)
JOIN (SELECT id, min(origin) AS hub_id FROM reach GROUP BY 1) USING (id)
WINDOW hub AS (PARTITION BY hub_id)
