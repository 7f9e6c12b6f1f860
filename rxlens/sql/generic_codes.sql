WITH codes AS (SELECT DISTINCT bnf_code AS raw_code FROM hospital_rx),
g AS (SELECT raw_code, substr(raw_code, 1, 9) || 'AA' || right(raw_code, 2) || right(raw_code, 2) AS generic_code FROM codes),
v AS (SELECT bnf_code, count(*) AS n FROM vmp WHERE bnf_code IS NOT NULL GROUP BY bnf_code)
SELECT g.raw_code, g.generic_code, g.raw_code = g.generic_code AS is_generic, CAST(COALESCE(v.n, 0) AS BIGINT) AS vmp_rows
FROM g LEFT JOIN v ON v.bnf_code = g.generic_code
