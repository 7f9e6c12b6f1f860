WITH raw AS (
  SELECT CAST(strptime(CAST(period AS VARCHAR), '%Y%m') AS DATE) AS month, * FROM hospital_rx WHERE period >= 201901),
changes AS (
  SELECT former_bnf_code, regexp_replace(current_bnf_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS current_bnf_code FROM bnf_map)
SELECT c.former_bnf_code, c.current_bnf_code, CAST(count(*) AS BIGINT) AS lines, min(r.month) AS first_month,
       max(r.month) AS last_month, CAST(sum(r.total_items) AS BIGINT) AS items, sum(r.total_actual_cost) AS actual_cost
FROM raw r JOIN changes c ON c.former_bnf_code = r.bnf_code
GROUP BY c.former_bnf_code, c.current_bnf_code
