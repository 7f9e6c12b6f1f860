WITH p AS (
  SELECT DISTINCT former_bnf_code, current_bnf_code,
         regexp_replace(current_bnf_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS current_trimmed
  FROM bnf_map),
f AS (
  SELECT p.*, former_bnf_code IN (SELECT presentation_code FROM bnf) AS former_listed,
         current_trimmed IN (SELECT presentation_code FROM bnf) AS current_listed,
         current_trimmed IN (SELECT former_bnf_code FROM bnf_map) AS chained
  FROM p)
SELECT * FROM f WHERE NOT former_listed OR NOT current_listed OR chained
