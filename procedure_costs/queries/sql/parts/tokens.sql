SELECT *, translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered_token
FROM abbreviations
WHERE expansion IS NOT NULL
