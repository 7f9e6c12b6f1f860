WITH o AS (SELECT * FROM ods WHERE least(legal_closed_date, CAST(operational_closed_date AS DATE)) IS NULL)
SELECT DISTINCT 'region' AS level, region, region AS value FROM o WHERE region IS NOT NULL
UNION
SELECT DISTINCT 'icb', region, icb FROM o WHERE icb IS NOT NULL
