WITH flagged AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN hospital_trust_code IS NULL THEN 'null_hospital' END,
      CASE WHEN hospital_trust_code <> regexp_replace(hospital_trust_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') THEN 'untrimmed_hospital' END,
      CASE WHEN bnf_name IS NULL THEN 'null_name' END,
      CASE WHEN total_quantity IS NULL OR total_items IS NULL OR total_actual_cost IS NULL THEN 'null_measure' END,
      CASE WHEN total_quantity < 0 OR total_items < 0 OR total_actual_cost < 0 THEN 'negative_measure' END,
      CASE WHEN length(bnf_code) NOT IN (11, 15) THEN 'bad_code_length' END], lambda x: x IS NOT NULL)) AS reasons
  FROM hospital_rx)
SELECT * FROM flagged WHERE len(reasons) > 0
