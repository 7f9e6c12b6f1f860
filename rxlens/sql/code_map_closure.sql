WITH RECURSIVE links AS (
  SELECT former_bnf_code AS src, max(regexp_replace(current_bnf_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS dst
  FROM bnf_map GROUP BY former_bnf_code),
walk(start, cur, path, hops, done, cyclic) AS (
  SELECT src, src, [src], 0, false, false FROM links
  UNION ALL
  SELECT w.start,
         CASE WHEN l.dst IS NULL OR list_contains(w.path, l.dst) THEN w.cur ELSE l.dst END,
         CASE WHEN l.dst IS NULL OR list_contains(w.path, l.dst) THEN w.path ELSE list_append(w.path, l.dst) END,
         CASE WHEN l.dst IS NULL THEN w.hops ELSE w.hops + 1 END,
         l.dst IS NULL OR list_contains(w.path, l.dst),
         l.dst IS NOT NULL AND list_contains(w.path, l.dst)
  FROM walk w LEFT JOIN links l ON l.src = w.cur
  WHERE NOT w.done)
SELECT start AS former_bnf_code, CASE WHEN cyclic THEN NULL ELSE cur END AS final_code,
       CAST(hops AS INTEGER) AS hops, cyclic
FROM walk WHERE done
