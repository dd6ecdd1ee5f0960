-- `json_valid` lets trailing commas and non-numbers pass, so those are looked for outside the strings.
SELECT *, coalesce(repaired[1] = '{' AND json_valid(repaired) AND NOT regexp_matches(
              regexp_replace(repaired, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]|(?i:nan|inf)'), false) AS accepted
FROM (
    SELECT *,
           regexp_replace(response_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
           regexp_replace(regexp_replace(stripped, '^```json', ''), '```$', '') AS unfenced,
           regexp_replace(unfenced, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare,
           regexp_replace(regexp_replace(bare, '^\[', '{'), '\]$', '}') AS repaired
    FROM description_replies
)
