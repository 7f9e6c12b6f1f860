SELECT max(regexp_extract(name, '_(\d{6})\.csv$', 1)) AS landed_month, CAST(count(*) AS BIGINT) AS files
FROM landing_files
WHERE starts_with(name, 'landing/hosp-rx/HOSP_RX_MONTHLY_') AND regexp_matches(name, '_(\d{6})\.csv$')
