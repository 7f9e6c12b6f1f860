SELECT period, bnf_code, bnf_name, hospital_trust_code, total_quantity, total_items, total_actual_cost, left(bnf_code, 2) AS chapter_prefix
FROM hospital_rx
WHERE period >= 201901 AND left(bnf_code, 2) NOT IN (SELECT chapter_code FROM bnf)
