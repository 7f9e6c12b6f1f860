WITH st AS (
  SELECT row_number() OVER () AS row_id, *, least(legal_closed_date, CAST(operational_closed_date AS DATE)) AS closed_date,
         COALESCE(ultimate_successors, CAST([] AS VARCHAR[])) AS succ
  FROM ods),
codes AS (SELECT ods_code, count(*) AS n, bool_or(closed_date IS NULL) AS has_open FROM st GROUP BY ods_code),
elements AS (SELECT row_id, unnest(succ) AS s FROM st),
element_flags AS (
  SELECT e.row_id, bool_or(c.ods_code IS NULL) AS unknown, bool_or(c.ods_code IS NOT NULL AND NOT c.has_open) AS closed_succ
  FROM elements e LEFT JOIN codes c ON c.ods_code = e.s GROUP BY e.row_id),
flagged AS (
  SELECT st.ods_code, st.ods_name, st.closed_date, st.ultimate_successors,
    list_sort(list_filter([
      CASE WHEN st.closed_date IS NOT NULL AND len(st.succ) = 0 THEN 'closed_no_successor' END,
      CASE WHEN st.closed_date IS NULL AND len(st.succ) > 0 THEN 'open_with_successor' END,
      CASE WHEN f.unknown THEN 'unknown_successor' END,
      CASE WHEN f.closed_succ THEN 'closed_successor' END,
      CASE WHEN list_contains(st.succ, st.ods_code) THEN 'self_successor' END,
      CASE WHEN c.n >= 2 THEN 'repeated_code' END],
      lambda x: x IS NOT NULL)) AS issues
  FROM st LEFT JOIN element_flags f ON f.row_id = st.row_id LEFT JOIN codes c ON c.ods_code = st.ods_code)
SELECT * FROM flagged WHERE len(issues) > 0
