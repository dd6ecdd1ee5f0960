WITH RECURSIVE sites AS (
    SELECT rndrng_npi, min(rndrng_npi) OVER (PARTITION BY street, zip) AS anchor
    FROM provider_addresses
    WHERE rndrng_npi IS NOT NULL AND trim(street, ' ') <> '' AND trim(zip, ' ') <> ''
),
links AS (SELECT rndrng_npi AS a, anchor AS b FROM sites UNION SELECT anchor, rndrng_npi FROM sites),
reach AS (
    SELECT DISTINCT rndrng_npi, rndrng_npi AS origin FROM provider_addresses WHERE rndrng_npi IS NOT NULL
    UNION
    SELECT b, origin FROM reach JOIN links ON a = rndrng_npi WHERE origin < b
)
SELECT rndrng_npi, min(origin) AS network_id, count(*) OVER (PARTITION BY min(origin)) AS network_size
FROM reach
GROUP BY 1
