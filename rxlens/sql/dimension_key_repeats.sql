WITH parts AS (
  SELECT 'bnf' AS table_name, presentation_code AS key_value, count(*) AS rows, count(DISTINCT (presentation_code, presentation, chapter_code, chapter)) AS distinct_rows FROM bnf GROUP BY 2
  UNION ALL
  SELECT 'bnf_map', former_bnf_code, count(*), count(DISTINCT (former_bnf_code, current_bnf_code)) FROM bnf_map GROUP BY 2
  UNION ALL
  SELECT 'vmp', bnf_code, count(*), count(DISTINCT (vpid, nm, bnf_code, controlinfo_cat)) FROM vmp WHERE bnf_code IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'ods', ods_code, count(*), count(DISTINCT (ods_code, ods_name, region, icb, legal_closed_date, operational_closed_date, ultimate_successors)) FROM ods GROUP BY 2
  UNION ALL
  SELECT 'bnf_chapter', chapter_code, count(*), count(*) FROM (SELECT DISTINCT chapter_code, chapter FROM bnf) GROUP BY 2)
SELECT table_name, key_value, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows FROM parts WHERE rows >= 2
