SELECT ods_code, ods_name,
       least(legal_closed_date, CAST(operational_closed_date AS DATE)) AS closed_date,
       least(legal_closed_date, CAST(operational_closed_date AS DATE)) IS NULL AS is_open,
       CAST(COALESCE(len(ultimate_successors), 0) AS INTEGER) AS successor_count
FROM ods
