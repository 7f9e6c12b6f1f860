SELECT ods_code, ods_name, region, icb, legal_closed_date, CAST(operational_closed_date AS DATE) AS operational_closed_date,
       ultimate_successors
FROM ods
