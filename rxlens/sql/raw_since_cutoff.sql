SELECT CAST(strptime(CAST(period AS VARCHAR), '%Y%m') AS DATE) AS month, period, bnf_code, bnf_name,
       hospital_trust_code, total_quantity, total_items, total_actual_cost
FROM hospital_rx WHERE period >= 201901
