WITH codes AS (SELECT DISTINCT bnf_code AS raw_code FROM hospital_rx),
g AS (SELECT raw_code, substr(raw_code, 1, 9) || 'AA' || right(raw_code, 2) || right(raw_code, 2) AS generic_code FROM codes)
SELECT g.raw_code, g.generic_code, v.controlinfo_cat AS raw_category,
       COALESCE(v.controlinfo_cat, 'No Controlled Drug Status') AS cd_category
FROM g LEFT JOIN vmp v ON v.bnf_code = g.generic_code
