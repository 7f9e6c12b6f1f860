SELECT ods_code AS predecessor, max(ultimate_successors[len(ultimate_successors)]) AS successor
FROM ods
WHERE least(legal_closed_date, CAST(operational_closed_date AS DATE)) IS NOT NULL
  AND len(ultimate_successors) > 0 AND ultimate_successors[len(ultimate_successors)] IS NOT NULL
GROUP BY ods_code
