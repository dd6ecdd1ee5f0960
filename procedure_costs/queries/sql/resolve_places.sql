WITH needs AS (
    SELECT address_id, address AS place FROM {{parts/addresses}}
    UNION
    SELECT address_id, zip FROM {{parts/addresses}} WHERE address NOT IN (SELECT place FROM {{parts/places}})
)
SELECT place, latitude IS NOT NULL AS resolved, latitude, longitude, count(*) AS address_rows
FROM needs LEFT JOIN {{parts/places}} USING (place)
WHERE place <> ''
GROUP BY ALL
