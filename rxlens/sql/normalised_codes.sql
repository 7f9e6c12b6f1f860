WITH codes AS (SELECT DISTINCT bnf_code AS raw_code FROM hospital_rx)
SELECT c.raw_code,
       regexp_replace(COALESCE(m.current_bnf_code, c.raw_code), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS current_code,
       m.former_bnf_code IS NOT NULL AS mapped
FROM codes c LEFT JOIN bnf_map m ON m.former_bnf_code = c.raw_code
