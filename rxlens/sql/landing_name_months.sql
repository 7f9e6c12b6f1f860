SELECT name, size_bytes, updated,
       CASE WHEN regexp_matches(name, '_(\d{6})\.csv$') THEN regexp_extract(name, '_(\d{6})\.csv$', 1) END AS month_text,
       regexp_matches(name, '_(\d{6})\.csv$') AND starts_with(name, 'landing/hosp-rx/HOSP_RX_MONTHLY_') AS counted
FROM landing_files
