SELECT *, concat_ws(', ', nullif(street, ''), nullif(city, ''), nullif(state, ''), nullif(zip, '')) AS address
FROM provider_addresses
