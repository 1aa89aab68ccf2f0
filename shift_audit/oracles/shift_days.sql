SELECT row_id, CAST(unnest(CASE WHEN len(d) = 0 THEN [NULL] ELSE d END) AS DATE) AS day
FROM (SELECT row_id, CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE) THEN generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY) ELSE [] END AS d FROM shift_log)
