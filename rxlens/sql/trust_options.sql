SELECT DISTINCT region, icb, ods_code, ods_name, ods_name || ' (' || ods_code || ')' AS label
FROM ods WHERE least(legal_closed_date, CAST(operational_closed_date AS DATE)) IS NULL
