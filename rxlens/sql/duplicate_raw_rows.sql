SELECT period, bnf_code, bnf_name, hospital_trust_code, total_quantity, total_items, total_actual_cost, CAST(count(*) AS BIGINT) AS copies
FROM hospital_rx
GROUP BY period, bnf_code, bnf_name, hospital_trust_code, total_quantity, total_items, total_actual_cost
HAVING count(*) >= 2
