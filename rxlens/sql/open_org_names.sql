SELECT ods_code, max(ods_name) AS ods_name FROM ods
WHERE least(legal_closed_date, CAST(operational_closed_date AS DATE)) IS NULL GROUP BY ods_code
