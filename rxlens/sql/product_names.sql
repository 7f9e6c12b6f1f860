WITH pairs AS (SELECT DISTINCT bnf_code AS raw_code, bnf_name AS raw_name FROM hospital_rx)
SELECT p.raw_code, p.raw_name, COALESCE(b.presentation, p.raw_name) AS bnf_name_out
FROM pairs p LEFT JOIN bnf b ON b.presentation_code = p.raw_code
